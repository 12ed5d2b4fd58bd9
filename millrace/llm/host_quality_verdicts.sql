WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        nullif(regexp_replace(lower(trim(
            coalesce(nullif(regexp_extract(source, '^\w+://([^/:?#]+)', 1), ''), source)
        )), '^www\.', ''), '') AS host
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first_word,
        unnest([concat_ws(' ', w[1], w[2], w[3]) FOR w IN list_zip(words, words[2:], words[3:], true)]) AS phrase
    FROM texts
),
repeats AS (
    SELECT doc_id, count(DISTINCT first_word + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1), range(3) steps(step)
    GROUP BY doc_id
),
checked AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n_repeat_words, 0) AS repeated,
        n_words < 50 OR 100 * repeated > 50 * n_words AS base_failed,
        concat_ws(
            ',',
            IF(100 * n_symbols > 10 * word_chars, 'many_symbols', NULL),
            IF(100 * n_dup_lines > 80 * len(lines), 'repeated_lines', NULL),
            IF(100 * repeated > 50 * n_words, 'repeated_phrases', NULL),
            IF(n_words < 50, 'too_short', NULL)
        ) AS failed_rules
    FROM texts LEFT JOIN repeats USING (doc_id)
),
hosts AS (
    SELECT host, count(*) AS host_docs, count(*) FILTER (WHERE failed_rules <> '') AS failures
    FROM checked
    GROUP BY host
),
prior AS (
    SELECT sum(failures) / sum(host_docs) AS mean,
        (sum(failures ** 2 / host_docs) - sum(host_docs) * mean ** 2) / (mean * (1 - mean)) - (count(*) - 1) AS excess,
        sum(host_docs) - sum(host_docs ** 2) / sum(host_docs) - (count(*) - 1) AS most_excess,
        CASE WHEN mean > 0 AND mean < 1 AND count(*) > 1 AND count(*) < sum(host_docs) AND excess > 0
            THEN least(greatest(most_excess / excess - 1, 2), 1000) ELSE 1000 END AS weight
    FROM hosts
    WHERE host IS NOT NULL
),
verdicts AS (
    SELECT host, host_docs, IF(host IS NULL, NULL, (failures + mean * weight) / (host_docs + weight)) AS rate,
        coalesce(rate > 0.5, false) AS host_blocked
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words, base_failed,
    failed_rules = '' AND NOT host_blocked AS kept, failed_rules, checked.host, host_docs, rate AS host_failure_rate,
    host_blocked
FROM checked JOIN verdicts ON checked.host IS NOT DISTINCT FROM verdicts.host
