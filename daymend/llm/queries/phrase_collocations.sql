WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )) AS parts(piece)
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, words[start:start + width - 1] AS words, count(*) AS f
    FROM pieces, unnest(range(1, 6)) AS widths(width), unnest(range(1, len(words) - width + 2)) AS starts(start)
    GROUP BY 1, 2 HAVING f >= 100
), inner_phrases AS (
    SELECT lang, words[start:start + width - 1] AS words, max(f) AS longer
    FROM counts, unnest(range(2, len(words))) AS widths(width), unnest(range(1, len(words) - width + 2)) AS starts(start)
    GROUP BY 1, 2
), scored AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, rest.f AS r, n,
        (1000 * whole.f::HUGEINT * n // (head.f::HUGEINT * rest.f))::BIGINT AS score, k AS cut
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
    JOIN totals USING (lang) LEFT JOIN inner_phrases USING (lang, words)
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[1:k]
    JOIN counts AS rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1:]
    WHERE coalesce(longer, 0) < whole.f
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score, cut
FROM scored QUALIFY rank <= 2000
