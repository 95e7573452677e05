"""Reference SQL (DuckDB dialect) for the record, count and model tables.

Each constant is a set of common table expressions over the raw tables
``gram1_lines``, ``gram2_lines`` and ``gram3_lines``; query-level SQL in the
plan modules selects from them.  The tests run these statements with DuckDB
on the same Parquet tables and compare the results with the Spark jobs, an
independent statement of what each job returns.
"""

# Good corpus lines as typed records (n, key, ngram, year, match_count), the
# bad lines with their reason, and the words of every record.
CORPUS_RECORDS_CTE = r"""
corpus_lines AS (
    SELECT 1 AS n, key, value FROM gram1_lines
    UNION ALL SELECT 2 AS n, key, value FROM gram2_lines
    UNION ALL SELECT 3 AS n, key, value FROM gram3_lines
),
line_fields AS (
    SELECT n, key, value, string_split(value, chr(9)) AS f FROM corpus_lines
),
line_status AS (
    SELECT n, key, value, f,
           CASE WHEN value IS NULL THEN 'null'
                WHEN len(f) < 3 THEN 'fields'
                WHEN NOT regexp_full_match(f[3], '-?[0-9]+')
                     OR TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'count'
           END AS reason
    FROM line_fields
),
records AS (
    SELECT n, key, f[1] AS ngram,
           CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
           TRY_CAST(f[3] AS BIGINT) AS match_count,
           list_filter(string_split(f[1], ' '), lambda x: x <> '') AS tokens
    FROM line_status WHERE reason IS NULL
),
unigram_tokens AS (
    SELECT key, year, unnest(list_distinct(list_filter(tokens, lambda x: x <> '*'))) AS w,
           match_count
    FROM records WHERE n = 1
),
bigram_prefixes AS (
    SELECT key, year, tokens[1] AS w1, tokens[2] AS w2, match_count
    FROM records WHERE n = 2 AND len(tokens) >= 2
),
trigram_prefixes AS (
    SELECT key, year, tokens[1] AS w1, tokens[2] AS w2, tokens[3] AS w3, match_count
    FROM records WHERE n = 3 AND len(tokens) >= 3
)
"""

# Word, pair and triple counts and the corpus total, from the CTEs above.
COUNT_TABLES_CTE = CORPUS_RECORDS_CTE + r""",
unigrams AS (
    SELECT w, CAST(sum(match_count) AS BIGINT) AS cnt FROM unigram_tokens GROUP BY w
),
bigrams AS (
    SELECT w1, w2, CAST(sum(match_count) AS BIGINT) AS cnt FROM bigram_prefixes GROUP BY w1, w2
),
trigrams AS (
    SELECT w1, w2, w3, CAST(sum(match_count) AS BIGINT) AS cnt
    FROM trigram_prefixes GROUP BY w1, w2, w3
),
total AS (
    SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) AS c0 FROM unigrams
)
"""

# Evidence, weights, scores and the ranked model, from the count tables.
MODEL_FROM_COUNTS_CTE = r"""
evidence AS (
    SELECT t.w1, t.w2, t.w3, t.cnt AS n3, p.cnt AS c2, s.cnt AS n2,
           u2.cnt AS c1, u3.cnt AS n1, total.c0
    FROM trigrams t
    JOIN bigrams p ON p.w1 = t.w1 AND p.w2 = t.w2
    JOIN bigrams s ON s.w1 = t.w2 AND s.w2 = t.w3
    JOIN unigrams u2 ON u2.w = t.w2
    JOIN unigrams u3 ON u3.w = t.w3
    CROSS JOIN total
),
weights AS (
    SELECT *, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2,
              (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3
    FROM evidence
),
scores AS (
    SELECT w1, w2, w3,
           k3 * n3 / c2 + (1 - k3) * k2 * n2 / c1 + (1 - k3) * (1 - k2) * n1 / c0 AS prob
    FROM weights WHERE c2 <> 0 AND c1 <> 0 AND c0 <> 0
),
model AS (
    SELECT w1, w2, w3, prob,
           CAST(row_number() OVER (PARTITION BY w1, w2 ORDER BY round(prob, 6) DESC, w3) AS INTEGER)
               AS rank
    FROM scores
)
"""

MODEL_CTE = COUNT_TABLES_CTE + "," + MODEL_FROM_COUNTS_CTE
