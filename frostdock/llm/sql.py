"""DuckDB reference SQL for two corpus queries, enumerating every n-gram and document pair."""


def _words(pattern: str) -> str:
    lowercased = (
        "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return f"regexp_extract_all(coalesce({lowercased}, ''), '{pattern}')"


_ALPHANUMERIC_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")

BENCHMARK_OVERLAP = f"""
WITH doc AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents), item AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), item_window AS (
    SELECT item_id, width, words[start + 1 : start + width] AS run
    FROM item, unnest(range(len(words) - width + 1)) AS starts(start) WHERE width > 0
), doc_window AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
           unnest([words[start + 1 : start + width] FOR start IN range(len(words))]) AS run
    FROM doc, (SELECT DISTINCT width FROM item_window)
), hit AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM doc_window JOIN item_window USING (run)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM doc LEFT JOIN hit USING (doc_id)
GROUP BY ALL
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE doc AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[start + 1 : start + 3], ' ')
        FOR start IN range(greatest(len(words) - 2, sign(len(words))))
    ]) AS shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)
), posting AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM doc
), link AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM posting a JOIN posting b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM doc
    UNION
    SELECT partner, reached FROM reach JOIN link USING (doc_id)
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = doc.doc_id) AS component_id,
       (SELECT count(*) FROM link WHERE link.doc_id = doc.doc_id) AS n_links
FROM doc
"""
