"""DuckDB equivalents of the `jobs` that can be expressed in SQL. Ids must be unique and non-null."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        if(strlen(html) >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

SUBSTRING_DEDUP = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
removed AS (
    SELECT doc_id, unnest(range(place, place + 13)) AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM tokens ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

_NORMAL_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_NORMAL_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_NORMAL_WORDS} AS words, least(13, len(words)) AS width FROM benchmark),
phrases AS (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM phrases)),
hits AS (
    SELECT doc_id, count(DISTINCT covered) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS covered
        FROM windows JOIN phrases USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
