"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

URL_FILTER_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict
    FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) ON true
"""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

JACCARD_JOIN_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[start:start + 3], ' ')
        FOR start IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))]) AS shingles
    FROM worded
), held AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached(doc_id, partner) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
)
SELECT doc_id, len(shingles) AS n_shingles, min(partner) AS component_id, count(*) AS component_size
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

SOURCE_DIVERGENCE_SQL = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS MATERIALIZED (
    SELECT lang, source, term, n,
           1 + 1000000000 * (coalesce(n, 0) + 2) // sum(coalesce(n, 0) + 2) OVER own AS p,
           1 + 1000000000 * (in_lang + 2) // sum(in_lang + 2) OVER own AS q
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*)::HUGEINT AS n FROM uses GROUP BY ALL) USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
), sums AS (
    SELECT lang, one.source, other.source AS item, sum((one.p - other.p) * (one.p - other.p) // (one.p + other.p)) AS f
    FROM shares AS one JOIN shares AS other USING (lang, term) GROUP BY ALL
), listed AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(f, 0) AS f
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, f::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY f DESC, item))::INTEGER AS rank
FROM listed QUALIFY part = 'pair' OR rank <= 10
"""


def _assign_centroids_sql(codebooks: str) -> str:
    return f"""
    SELECT vec_id, part, entry, sum((cells.value - entries.value) * (cells.value - entries.value)) AS distance
    FROM cells JOIN {codebooks} AS entries USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1"""


def _update_centroids_sql(codebooks: str) -> str:
    return f"""
    SELECT part, entry, place, coalesce(mean, value) AS value FROM {codebooks} LEFT JOIN (
        SELECT part, entry, place, floor(sum(value) / count(*))::BIGINT AS mean
        FROM cells JOIN ({_assign_centroids_sql(codebooks)}) USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)"""


VECTOR_CODES_SQL = f"""
WITH usable AS (
    FROM embeddings WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), cells AS MATERIALIZED (
    SELECT vec_id, 16 * place // width AS part, place, floor(256 * x::DOUBLE)::BIGINT AS value FROM (
        SELECT vec_id, len(embedding) AS width, unnest(range(len(embedding))) AS place, unnest(embedding) AS x
        FROM usable)
), initial AS MATERIALIZED (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, value FROM cells QUALIFY entry < 64
), moved_once AS MATERIALIZED ({_update_centroids_sql("initial")}
), moved_twice AS MATERIALIZED ({_update_centroids_sql("moved_once")}
), codes AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM ({_assign_centroids_sql("moved_twice")}) GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(value, ',' ORDER BY part, entry, place)) FROM moved_twice) AS codebooks_sha256
FROM codes JOIN usable USING (vec_id)
"""
