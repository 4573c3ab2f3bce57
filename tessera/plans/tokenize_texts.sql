-- Lower-cased word tokens of each decoded message text, split at every character that is
-- not an ASCII letter, digit or underscore.
WITH decoded AS (SELECT topic, "partition", "offset", try(decode(value)) AS v FROM messages)
SELECT topic, "partition", "offset",
       list_filter(regexp_split_to_array(lower(replace(substr(v, strpos(v, '||') + 2), 'İ', 'i')), '[^a-z0-9_]'),
                   lambda t: t <> '') AS words
FROM decoded WHERE v IS NOT NULL AND strpos(v, '||') > 0
