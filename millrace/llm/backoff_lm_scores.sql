WITH texts AS (
    SELECT doc_id, crc32_of_id % 10 = 0 AS held_out,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM (
        -- CRC-32, bit by bit; 3988292384 is its reflected polynomial.
        SELECT *, xor(4294967295, list_reduce(
            [4294967295] || flatten([
                [(ascii(digit) >> place) & 1 FOR place IN range(8)] FOR digit IN string_split(doc_id::VARCHAR, '')
            ]),
            lambda crc, next_bit: xor(crc >> 1, 3988292384 * (xor(crc, next_bit) & 1))
        )) AS crc32_of_id
        FROM documents
    )
),
-- A space, which no word holds, stands for the end of a text and for what comes before its start.
tokens AS (
    SELECT doc_id, held_out, token, lag(token, 1, ' ') OVER in_text AS previous,
        CASE WHEN place > 1 THEN lag(token, 2, ' ') OVER in_text END AS before_previous
    FROM (SELECT *, unnest(words || [' ']) AS token, unnest(range(1, len(words) + 2)) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
),
singles AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL),
pairs AS (SELECT previous, token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL),
triples AS (SELECT before_previous, previous, token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY ALL),
corpus AS (SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM singles),
chances AS (
    SELECT t.doc_id, t.held_out, train_tokens, single.n IS NOT NULL AS known,
        (coalesce(single.n, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (vocabulary + 1)) AS alone,
        (coalesce(pair.n, 0) + 1000 * alone) / (coalesce(single_history.n, 0) + 1000) AS after_one,
        (coalesce(triple.n, 0) + 300 * after_one) / (coalesce(pair_history.n, 0) + 300) AS after_two
    FROM corpus, tokens t
    LEFT JOIN singles single ON single.token = t.token
    LEFT JOIN singles single_history ON single_history.token = t.previous
    LEFT JOIN pairs pair ON pair.previous = t.previous AND pair.token = t.token
    LEFT JOIN pairs pair_history ON pair_history.previous = t.before_previous AND pair_history.token = t.previous
    LEFT JOIN triples triple
        ON triple.before_previous = t.before_previous AND triple.previous = t.previous AND triple.token = t.token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (WHERE known) AS n_known, train_tokens,
    sum(log10(alone)) AS base_score, sum(log10(after_two)) AS score, pow(10, -score / n_tokens) AS perplexity
FROM chances
GROUP BY doc_id, held_out, train_tokens
