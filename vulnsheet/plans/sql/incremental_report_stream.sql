WITH d AS (SELECT * FROM advisory_docs QUALIFY row_number() OVER (PARTITION BY doc_id) = 1),
cur AS (SELECT doc_id, tracking_id FROM (SELECT DISTINCT doc_id, tracking_id, current_release FROM advisory_docs)
        QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY current_release DESC, doc_id DESC) = 1),
e AS (SELECT doc_id, doc_key, unnest(Vulnerability) AS v FROM d WHERE doc_id IN (SELECT doc_id FROM cur)),
sc AS (SELECT doc_id, doc_key, v.CVE AS cve, v.Ordinal AS ordinal, v.Title.Value AS title,
              unnest(v.CVSSScoreSets) AS s FROM e),
scp AS (SELECT sc.*, x.p FROM sc LEFT JOIN LATERAL (SELECT unnest(sc.s.ProductID) AS p) x ON true),
rev AS (SELECT doc_id, v.CVE AS cve, unnest(v.RevisionHistory) AS r FROM e),
st AS (SELECT doc_id, v.CVE AS cve, unnest(v.ProductStatuses) AS st FROM e),
th0 AS (SELECT doc_id, v.CVE AS cve, unnest(v.Threats) AS t FROM e),
th AS (SELECT th0.*, x.p FROM th0, LATERAL (SELECT unnest(list_distinct(th0.t.ProductID)) AS p) x),
rm0 AS (SELECT DISTINCT doc_id, v.CVE AS cve, r.Type AS rtype, r.SubType AS subtype, r.Description.Value AS descr,
               r.URL AS url, r.Supercedence AS sup, r.FixedBuild AS build, r.RestartRequired.Value AS restart,
               r.ProductID AS ids
        FROM (SELECT doc_id, v, unnest(v.Remediations) AS r FROM e)),
rm AS (SELECT rm0.*, x.p FROM rm0, LATERAL (SELECT unnest(list_distinct(rm0.ids)) AS p) x),
b AS (SELECT doc_id, unnest(ProductTree.Branch) AS b FROM d),
f AS (SELECT doc_id, unnest(b.Items) AS f FROM b),
fam AS (SELECT doc_id, i.ProductID AS pid, i.Value AS pname FROM (
          SELECT doc_id, unnest(f.Items) AS i FROM f WHERE f.Name = 'Windows') WHERE i.Value IS NOT NULL)
SELECT cur.tracking_id, scp.doc_id, scp.doc_key, scp.cve AS CVE, scp.ordinal AS Ordinal, scp.title AS Title_Value,
       scp.s.BaseScore AS CVSSScoreSets_BaseScore, scp.s.TemporalScore AS CVSSScoreSets_TemporalScore,
       scp.s.Vector AS CVSSScoreSets_Vector, scp.p AS CVSSScoreSets_ProductID,
       rev.r.Number AS RevisionHistory_Number, rev.r.Date AS RevisionHistory_Date,
       rev.r.Description.Value AS RevisionHistory_Description_Value,
       st.st.Type AS ProductStatuses_Type, st.st.ProductID AS ProductStatuses_ProductID,
       th.t.Type AS Threats_Type, th.t.Description.Value AS Threats_Description_Value,
       th.t.DateSpecified AS Threats_DateSpecified, th.p AS Threats_ProductID,
       rm.rtype AS Remediations_Type, rm.subtype AS Remediations_SubType, rm.descr AS Remediations_Description_Value,
       rm.url AS Remediations_URL, rm.sup AS Remediations_Supercedence, rm.build AS Remediations_FixedBuild,
       rm.restart AS Remediations_RestartRequired_Value, rm.p AS Remediations_ProductID,
       fam.pname AS ProductTree_Value
FROM scp
JOIN cur ON cur.doc_id = scp.doc_id
JOIN fam ON fam.doc_id = scp.doc_id AND fam.pid = scp.p
JOIN rm ON rm.doc_id = scp.doc_id AND rm.cve = scp.cve AND rm.p = scp.p
LEFT JOIN th ON th.doc_id = scp.doc_id AND th.cve = scp.cve AND th.p = scp.p
LEFT JOIN rev ON rev.doc_id = scp.doc_id AND rev.cve = scp.cve
LEFT JOIN st ON st.doc_id = scp.doc_id AND st.cve = scp.cve
