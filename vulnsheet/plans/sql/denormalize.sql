WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
e AS (SELECT doc_id, doc_key, unnest(Vulnerability) AS v FROM d),
sc AS (SELECT doc_id, doc_key, v.CVE AS cve, v.Ordinal AS ordinal, v.Title.Value AS title,
              unnest(v.CVSSScoreSets) AS s FROM e),
scp AS (SELECT sc.*, x.p FROM sc LEFT JOIN LATERAL (SELECT unnest(sc.s.ProductID) AS p) x ON true),
rev AS (SELECT doc_id, v.CVE AS cve, unnest(v.RevisionHistory) AS r FROM e),
st AS (SELECT doc_id, v.CVE AS cve, unnest(v.ProductStatuses) AS st FROM e),
th0 AS (SELECT doc_id, v.CVE AS cve, unnest(v.Threats) AS t FROM e),
th AS (SELECT th0.*, x.p FROM th0, LATERAL (SELECT unnest(list_distinct(th0.t.ProductID)) AS p) x),
rm0 AS (SELECT DISTINCT doc_id, doc_key, v.CVE AS cve, r.Type AS rtype, r.SubType AS subtype,
               r.Description.Value AS descr, r.URL AS url, r.Supercedence AS sup, r.FixedBuild AS build,
               r.RestartRequired.Value AS restart, r.ProductID AS ids
        FROM (SELECT doc_id, doc_key, v, unnest(v.Remediations) AS r FROM e)),
rm AS (SELECT rm0.*, x.p FROM rm0 LEFT JOIN LATERAL (SELECT unnest(list_distinct(rm0.ids)) AS p) x ON true),
rows AS (
  SELECT scp.*, rev.r, st.st, th.t, th.p AS tp
  FROM scp
  LEFT JOIN th ON th.doc_id = scp.doc_id AND th.cve = scp.cve AND th.p = scp.p
  LEFT JOIN rev ON rev.doc_id = scp.doc_id AND rev.cve = scp.cve
  LEFT JOIN st ON st.doc_id = scp.doc_id AND st.cve = scp.cve)
SELECT rm.doc_id, rm.doc_key, rows.cve AS CVE, rows.ordinal AS Ordinal, rows.title AS Title_Value,
       rows.s.BaseScore AS CVSSScoreSets_BaseScore, rows.s.TemporalScore AS CVSSScoreSets_TemporalScore,
       rows.s.Vector AS CVSSScoreSets_Vector, rows.p AS CVSSScoreSets_ProductID,
       rows.r.Number AS RevisionHistory_Number, rows.r.Date AS RevisionHistory_Date,
       rows.r.Description.Value AS RevisionHistory_Description_Value,
       rows.st.Type AS ProductStatuses_Type, rows.st.ProductID AS ProductStatuses_ProductID,
       rows.t.Type AS Threats_Type, rows.t.Description.Value AS Threats_Description_Value,
       rows.t.DateSpecified AS Threats_DateSpecified, rows.tp AS Threats_ProductID,
       rm.rtype AS Remediations_Type, rm.subtype AS Remediations_SubType, rm.descr AS Remediations_Description_Value,
       rm.url AS Remediations_URL, rm.sup AS Remediations_Supercedence, rm.build AS Remediations_FixedBuild,
       rm.restart AS Remediations_RestartRequired_Value, rm.p AS Remediations_ProductID
FROM rows RIGHT JOIN rm ON rm.doc_id = rows.doc_id AND rm.cve = rows.cve AND rm.p = rows.p
