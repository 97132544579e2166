SELECT *, greatest(proba_indoor, proba_outdoor, proba_relax) AS confidence,
       CASE confidence WHEN proba_indoor THEN 'indoor' WHEN proba_outdoor THEN 'outdoor' ELSE 'relax' END AS predicted,
       predicted = label AS is_right
FROM evaluation_rows
WHERE label IN ('indoor', 'outdoor', 'relax') AND proba_indoor + proba_outdoor + proba_relax IS NOT NULL
