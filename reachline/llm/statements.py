"""Reference implementations in plain DuckDB SQL for the corpus queries that can be expressed in SQL."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark WHERE item_id IS NOT NULL
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_starts AS (
    SELECT id, words, least(len(words), 13) AS size, unnest(range(1, len(words) - least(len(words), 13) + 2)) AS start
    FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, size, words[start:start + size - 1] AS run FROM item_starts
), document_runs AS (
    SELECT row_id, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM split WHERE NOT is_item)
), hit_words AS (
    SELECT row_id, item_id, unnest(range(start, start + size)) AS place FROM document_runs JOIN windows USING (run)
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hit_words GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (row_id)
WHERE NOT is_item
"""

LISTED_VERDICTS_SQL = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
        translate(
            coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector) AS score
    FROM usable AS asking JOIN usable AS other ON len(asking.vector) = len(other.vector)
    WHERE asking.vec_id % 20 = 0 AND asking.vec_id != other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), runs AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces)
), counts AS MATERIALIZED (
    SELECT lang, run, count(*) AS f FROM runs GROUP BY ALL HAVING f >= 10
), absorbed AS (
    SELECT lang, part AS run
    FROM (SELECT lang, unnest([run[1:2], run[2:3]]) AS part, f AS longer FROM counts WHERE len(run) = 3)
    JOIN counts USING (lang)
    WHERE part = counts.run AND 100 * longer >= 50 * f
), cuts AS (
    SELECT lang, run, f AS a, unnest(range(1, len(run))) AS k FROM counts ANTI JOIN absorbed USING (lang, run)
), weakest AS (
    SELECT cuts.lang, array_to_string(cuts.run, ' ') AS phrase, a, head.f AS l, tail.f AS r,
        (1000000 * a::HUGEINT * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.run = cuts.run[1:k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.run = cuts.run[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.run ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
