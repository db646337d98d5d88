"""Brute-force DuckDB reference queries that define the expected results of the corpus queries."""

from daybook.llm.spotsigs import COMMON_WORDS

_COMPONENTS_CTE = """
reach(id, reached) AS (
    SELECT a, b FROM links
    UNION
    SELECT id, b FROM reach JOIN links ON reached = a
),
smallest AS (SELECT id, least(id, min(reached)) AS component_id FROM reach GROUP BY id)
"""

DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 1) + 1), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
       coalesce(component_id, doc_id) = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN smallest ON id = doc_id
"""

_IS_FINITE = (
    "list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))"
)
_VALID_VECTORS_CTE = f"""usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE {_IS_FINITE} AND list_bool_or(list_transform(embedding, lambda x: x <> 0))
)"""

DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE {_VALID_VECTORS_CTE},
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.95
),
degrees AS (SELECT a AS vec_id, count(*) AS n FROM links GROUP BY a),
{_COMPONENTS_CTE}
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(component_id, vec_id) AS component_id,
       coalesce(component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN degrees USING (vec_id) LEFT JOIN smallest ON id = vec_id
"""

# Ground truth for measuring the recall of the approximate nearest neighbour search.
TRUE_EMBEDDING_NEIGHBOURS = f"""
WITH {_VALID_VECTORS_CTE},
scored AS (
    SELECT q.vec_id AS query_id, x.vec_id, list_inner_product(q.vector, x.vector) AS score
    FROM usable q JOIN usable x ON q.vec_id <> x.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

_ASSIGNMENT_CTE = """
assigned{0} AS MATERIALIZED (
    SELECT vec_id, label, part, own, entry,
        list_sum(list_transform(own, lambda x, i: (x - centre[i]) * (x - centre[i]))) AS distance
    FROM parts JOIN codebooks{0} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)"""
_UPDATE_CTE = """
sums{0} AS (
    SELECT part, entry, i, sum(own[i]) AS total, count(*) AS n
    FROM assigned{0}, range(1, len(own) + 1) positions(i) GROUP BY ALL
),
means{0} AS (
    SELECT part, entry, list((total - (total % n + n) % n) // n ORDER BY i)::BIGINT[] AS mean
    FROM sums{0} GROUP BY ALL
),
codebooks{1} AS MATERIALIZED (
    SELECT part, entry, coalesce(mean, centre) AS centre
    FROM codebooks{0} LEFT JOIN means{0} USING (part, entry)
)"""
_REFINEMENT_CTES = ",".join(
    f"{_ASSIGNMENT_CTE},{_UPDATE_CTE}".format(i, i + 1) for i in range(6)
)

EMBEDDING_CODES = f"""
WITH grid AS (
    SELECT vec_id, label,
        list_transform(embedding, lambda x: floor(4096 * x::DOUBLE)::BIGINT) AS steps
    FROM embeddings WHERE {_IS_FINITE}
),
parts AS MATERIALIZED (
    SELECT vec_id, label, part,
        steps[part * len(steps) // 8 + 1:(part + 1) * len(steps) // 8] AS own
    FROM grid, range(8) numbers(part)
),
codebooks0 AS MATERIALIZED (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, own AS centre
    FROM parts QUALIFY entry < 16
),
{_REFINEMENT_CTES},
{_ASSIGNMENT_CTE.format(6)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (
        SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry))
        FROM codebooks6
    ) AS codebooks_sha256
FROM assigned6 GROUP BY vec_id, label
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
prefixes(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM prefixes, letters WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
        left(filter_order, step - 1) AS earlier
    FROM prefixes, range(1, 6) numbers(step) WHERE length(filter_order) = 5
),
worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 10 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')
    ) AS failed
    FROM worded LEFT JOIN labels USING (doc_id)
),
applied AS (
    SELECT *, contains(failed, letter) AS fails, translate(failed, earlier, '') <> failed AS is_gone
    FROM judged, steps
),
counted AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT is_gone AND NOT fails) AS kept,
        count(*) FILTER (NOT is_gone AND fails) AS removed,
        count(*) FILTER (is_gone AND fails) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (NOT is_gone AND fails AND quality = 1) AS good_lost,
        count(*) FILTER (NOT is_gone AND fails AND toxic = 1) AS toxic_lost
    FROM applied GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""

# The sampled documents depend on the seed; sizes and targets do not.
SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size, 2 * source_size AS cap,
        [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
),
levels AS (
    SELECT (1.5 * sum(source_size) OVER () - sum(cap) OVER fuller + cap)
        / (sum(weight) OVER () - sum(weight) OVER fuller + weight) AS level
    FROM sources WINDOW fuller AS (ORDER BY cap / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
    least(cap, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

# Only valid for pages without cross-host links, where the scores equal the seed scores.
UNLINKED_URL_VERDICTS = """
WITH rules(domain, start, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS host
    FROM pages
),
ruled AS (
    SELECT page_id, host, path, domain || start AS rule, verdict AS by_rule
    FROM located
    LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, start)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
),
scored AS (
    SELECT *, round(avg(if(by_rule = 'allow', 1, 0)) OVER own_host, 9) AS trust,
        round(avg(if(by_rule = 'block', 1, 0)) OVER own_host, 9) AS distrust
    FROM ruled WINDOW own_host AS (PARTITION BY host)
)
SELECT page_id, host, path, rule,
    coalesce(by_rule, if(distrust >= 0.2 AND trust < 0.1, 'block', 'allow')) AS verdict,
    trust, distrust
FROM scored
"""

FINGERPRINT_CLASSES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, text, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words,
        list_filter(words, lambda word: word NOT IN {COMMON_WORDS}) AS content
    FROM documents
),
spots AS (
    SELECT doc_id, i, word, word IN {COMMON_WORDS} AS is_anchor,
        count(*) FILTER (NOT is_anchor) OVER (PARTITION BY doc_id ORDER BY i) AS n_before
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM worded)
),
anchored AS (
    SELECT doc_id, [word] || content[n_before + 1:n_before + 2] AS signature
    FROM spots JOIN worded USING (doc_id) WHERE is_anchor AND n_before < len(content)
),
signatures AS (
    FROM anchored
    UNION
    SELECT doc_id, words[i:i + 2] FROM spots JOIN worded USING (doc_id)
    WHERE doc_id NOT IN (SELECT doc_id FROM anchored)
    UNION
    SELECT doc_id, [text] FROM worded WHERE len(words) = 0 AND text <> ''
),
sizes AS (SELECT doc_id, count(*) AS n FROM signatures GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM signatures x JOIN signatures y USING (signature) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 5 * shared.n >= 4 * (x.n + y.n - shared.n)
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(component_id, doc_id) AS class_id, class_id = doc_id AS kept
FROM documents LEFT JOIN smallest ON id = doc_id
"""

# A match's end offset is the cumulative length of the gaps and matches up to and including it.
BASE_SECRETS = r"""
WITH rules(kind, pattern, shortest) AS (
    VALUES
        ('assign',
         '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 8),
        ('access', '(AKIA[A-Z0-9]+)', 16),
        ('hex', '([0-9a-f]+)', 32)
),
matches AS (
    SELECT doc_id, kind, shortest, unnest(whole) AS match, generate_subscripts(whole, 1) AS number,
        unnest(regexp_extract_all(text, pattern, 1)) AS secret,
        unnest(string_split_regex(text, pattern)[:len(whole)]) AS gap
    FROM (SELECT *, regexp_extract_all(text, pattern) AS whole FROM documents, rules)
),
located AS (
    SELECT *, sum(length(gap || match)) OVER (PARTITION BY doc_id, kind ORDER BY number) AS reach
    FROM matches
)
SELECT doc_id, kind, (reach - length(secret))::INT AS start, reach::INT AS "end"
FROM located WHERE length(secret) >= shortest
"""
