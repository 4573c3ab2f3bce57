-- Count of each vocabulary term (in at least five messages; all such terms while there are
-- at most 10,000 of them) in each message.
WITH decoded AS (SELECT topic, "partition", "offset", try(decode(value)) AS v FROM messages),
words AS (
  SELECT topic, "partition", "offset",
         list_filter(regexp_split_to_array(lower(substr(v, strpos(v, '||') + 2)), '[^a-z0-9_]'),
                     lambda t: t <> '') AS words
  FROM decoded WHERE v IS NOT NULL AND strpos(v, '||') > 0
),
-- Spark's standard English stop-word list.
stop AS (SELECT unnest(['i', 'me', 'my', 'myself', 'we', 'our', 'ours', 'ourselves', 'you', 'your', 'yours', 'yourself', 'yourselves', 'he', 'him', 'his', 'himself', 'she', 'her', 'hers', 'herself', 'it', 'its', 'itself', 'they', 'them', 'their', 'theirs', 'themselves', 'what', 'which', 'who', 'whom', 'this', 'that', 'these', 'those', 'am', 'is', 'are', 'was', 'were', 'be', 'been', 'being', 'have', 'has', 'had', 'having', 'do', 'does', 'did', 'doing', 'a', 'an', 'the', 'and', 'but', 'if', 'or', 'because', 'as', 'until', 'while', 'of', 'at', 'by', 'for', 'with', 'about', 'against', 'between', 'into', 'through', 'during', 'before', 'after', 'above', 'below', 'to', 'from', 'up', 'down', 'in', 'out', 'on', 'off', 'over', 'under', 'again', 'further', 'then', 'once', 'here', 'there', 'when', 'where', 'why', 'how', 'all', 'any', 'both', 'each', 'few', 'more', 'most', 'other', 'some', 'such', 'no', 'nor', 'not', 'only', 'own', 'same', 'so', 'than', 'too', 'very', 's', 't', 'can', 'will', 'just', 'don', 'should', 'now', 'i''ll', 'you''ll', 'he''ll', 'she''ll', 'we''ll', 'they''ll', 'i''d', 'you''d', 'he''d', 'she''d', 'we''d', 'they''d', 'i''m', 'you''re', 'he''s', 'she''s', 'it''s', 'we''re', 'they''re', 'i''ve', 'we''ve', 'you''ve', 'they''ve', 'isn''t', 'aren''t', 'wasn''t', 'weren''t', 'haven''t', 'hasn''t', 'hadn''t', 'don''t', 'doesn''t', 'didn''t', 'won''t', 'wouldn''t', 'shan''t', 'shouldn''t', 'mustn''t', 'can''t', 'couldn''t', 'cannot', 'could', 'here''s', 'how''s', 'let''s', 'ought', 'that''s', 'there''s', 'what''s', 'when''s', 'where''s', 'who''s', 'why''s', 'would']) AS word),
tokens AS (
  SELECT topic, "partition", "offset", unnest(words) AS t, generate_subscripts(words, 1) AS pos
  FROM words
), kept AS (
  SELECT * FROM tokens WHERE lower(t) NOT IN (SELECT word FROM stop)
), filtered AS (
  SELECT topic, "partition", "offset",
         coalesce(list(t ORDER BY pos) FILTER (WHERE t IS NOT NULL), []::VARCHAR[]) AS filtered
  FROM words LEFT JOIN kept USING (topic, "partition", "offset")
  GROUP BY topic, "partition", "offset"
)
, terms AS (
  SELECT topic, "partition", "offset", unnest(filtered) AS term FROM filtered
), vocabulary AS (
  SELECT term FROM terms GROUP BY term
  HAVING count(DISTINCT (topic, "partition", "offset")) >= 5
)
SELECT topic, "partition", "offset", term, CAST(count(*) AS INTEGER) AS n
FROM terms WHERE term IN (SELECT term FROM vocabulary)
GROUP BY 1, 2, 3, 4
