SELECT slot_kind, generate_subscripts(keywords, 1) AS keyword_no, unnest(keywords) AS keyword
FROM (VALUES ('outdoor', ['park', 'shrine', 'viewpoint', 'garden']),
             ('indoor', ['aquarium', 'gallery', 'museum', 'cinema']),
             ('relax', ['cafe', 'hot_spring', 'library', 'spa']),
             ('lunch', ['restaurant', 'ramen', 'soba']),
             ('cafe', ['cafe'])) AS kinds(slot_kind, keywords)
