WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, doc_key, unnest(Vulnerability) AS v, unnest(range(len(Vulnerability))) AS pos FROM d),
e2 AS (SELECT * FROM e WHERE pos IN (1, 2)),
el AS (SELECT doc_id, doc_key, v.CVE AS cve, v.Ordinal AS ordinal, v.Title.Value AS title FROM e2),
sc AS (SELECT doc_id, v.CVE AS cve, s.BaseScore AS b, s.TemporalScore AS t, s.Vector AS vec,
              array_to_string(coalesce(s.ProductID, []), '; ') AS skey
       FROM (SELECT doc_id, v, unnest(v.CVSSScoreSets) AS s FROM e2)),
rev AS (SELECT doc_id, v.CVE AS cve, unnest(v.RevisionHistory) AS r FROM e2),
st AS (SELECT doc_id, v.CVE AS cve, unnest(v.ProductStatuses) AS st FROM e2),
th AS (SELECT doc_id, t.Type AS ttype, t.Description.Value AS tdesc, t.DateSpecified AS tdate,
              array_to_string(coalesce(t.ProductID, []), '; ') AS tkey
       FROM (SELECT doc_id, unnest(v.Threats) AS t FROM e2)),
rm0 AS (SELECT doc_id, doc_key, unnest(v.Remediations) AS r FROM e2),
rm AS (SELECT rm0.doc_id, rm0.doc_key, rm0.r, x.p FROM rm0 LEFT JOIN LATERAL (SELECT unnest(rm0.r.ProductID) AS p) x ON true),
rows AS (
  SELECT el.*, sc.b, sc.t, sc.vec, sc.skey, rev.r AS rv, st.st, th.ttype, th.tdesc, th.tdate, th.tkey
  FROM el
  LEFT JOIN sc ON sc.doc_id = el.doc_id AND sc.cve IS NOT DISTINCT FROM el.cve
  LEFT JOIN rev ON rev.doc_id = el.doc_id AND rev.cve IS NOT DISTINCT FROM el.cve
  LEFT JOIN st ON st.doc_id = el.doc_id AND st.cve IS NOT DISTINCT FROM el.cve
  LEFT JOIN th ON th.doc_id = el.doc_id AND th.tkey = sc.skey),
b AS (SELECT doc_id, unnest(ProductTree.Branch) AS b FROM d),
f AS (SELECT doc_id, unnest(b.Items) AS f FROM b),
fam AS (SELECT doc_id, i.ProductID AS pid, i.Value AS pname FROM (
          SELECT doc_id, unnest(f.Items) AS i FROM f WHERE f.Name = 'Windows') WHERE i.Value IS NOT NULL)
SELECT rm.doc_id, rm.doc_key, rows.cve AS CVE, rows.ordinal AS Ordinal, rows.title AS Title_Value,
       rows.b AS CVSSScoreSets_BaseScore, rows.t AS CVSSScoreSets_TemporalScore, rows.vec AS CVSSScoreSets_Vector,
       rows.skey AS CVSSScoreSets_ProductID, rows.rv.Number AS RevisionHistory_Number, rows.rv.Date AS RevisionHistory_Date,
       rows.rv.Description.Value AS RevisionHistory_Description_Value,
       rows.st.Type AS ProductStatuses_Type, rows.st.ProductID AS ProductStatuses_ProductID,
       rows.ttype AS Threats_Type, rows.tdesc AS Threats_Description_Value, rows.tdate AS Threats_DateSpecified,
       rows.tkey AS Threats_ProductID,
       rm.r.Type AS Remediations_Type, rm.r.SubType AS Remediations_SubType,
       rm.r.Description.Value AS Remediations_Description_Value, rm.r.URL AS Remediations_URL,
       rm.r.Supercedence AS Remediations_Supercedence, rm.r.FixedBuild AS Remediations_FixedBuild,
       rm.r.RestartRequired.Value AS Remediations_RestartRequired_Value, rm.p AS Remediations_ProductID,
       fam.pname AS ProductTree_Value
FROM rows INNER JOIN rm ON rm.doc_id = rows.doc_id AND rm.p IS NOT DISTINCT FROM rows.tkey
JOIN fam ON fam.doc_id = rm.doc_id AND fam.pid = rows.skey
