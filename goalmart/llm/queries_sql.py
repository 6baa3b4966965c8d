"""Brute-force DuckDB SQL reference queries for the corpus reports that have exact results."""

EXACT_COPIES = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
), grouped AS (
    SELECT doc_id, body, first_value(doc_id) OVER (PARTITION BY body ORDER BY n_chars DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY body) AS group_size
    FROM texts
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256 FROM grouped"""

_WORDS = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first_word,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(first_word, first_word + size)) AS word
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

# Only valid for pages with a single `article` element that has no boilerplate and only the most common HTML entities.
MARKED_ARTICLES = r"""
WITH blocks AS (
    SELECT page_id, url,
        regexp_split_to_array(regexp_extract(html, '(?s)<article>(.*)</article>', 1), '</?(h1|p|br)>') AS blocks
    FROM pages
), articles AS (
    SELECT page_id, url, array_to_string(list_filter(
        [trim(regexp_replace(regexp_replace(block, '<[^>]*>', '', 'g'), '\s+', ' ', 'g')) FOR block IN blocks],
        lambda line: line != ''), chr(10)) AS encoded
    FROM blocks
)
SELECT page_id, url, text, length(text) AS n_chars FROM (
    SELECT *, coalesce(encoded, '').replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
        .replace('&#x27;', chr(39)).replace('&amp;', '&') AS text
    FROM articles
)"""
