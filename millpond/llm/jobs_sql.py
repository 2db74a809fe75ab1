"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

RULE_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)),
twice AS (SELECT doc_id, place FROM windows QUALIFY count(shingle) OVER (PARTITION BY doc_id, shingle) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM twice) GROUP BY doc_id),
checked AS (
    SELECT doc_id, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR 100 * n_dup_lines > 30 * len(lines) AS rule_failed
    FROM split LEFT JOIN repeats USING (doc_id)),
hosts AS (SELECT source AS host, count(*) AS n_docs, sum(rule_failed::INT) AS n_failed FROM checked GROUP BY source),
moments AS (
    SELECT *, avg(n_failed / n_docs) OVER () AS mean, avg(1 / n_docs) OVER () AS chance,
           coalesce(var_samp(n_failed / n_docs) OVER (), 0) AS variance
    FROM hosts),
rates AS (
    SELECT host, mean, variance - mean * (1 - mean) * chance AS excess,
           IF(excess <= 0, 10000, least(greatest(mean * (1 - mean) * (1 - chance) / excess - 1, 2), 10000)) AS strength,
           (n_failed + mean * strength) / (n_docs + strength) AS rate
    FROM moments)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND 1 - rate >= 0.6 * (1 - mean) AS kept, rule_failed, round(rate, 6) AS host_rate
FROM checked JOIN rates ON source IS NOT DISTINCT FROM host
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referring AS (
    SELECT *,
           IF(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""
