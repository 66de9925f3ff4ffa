"""Reference SQL (DuckDB dialect) stating what the queries in ``queries.py`` return.

Each constant is a complete statement over views named after the tables
(``gram_records``, ``stop_lists``, ``volumes``, ``judged_pairs``,
``run_requests``). They are written independently of the Spark code, with window
functions and plain joins, and serve as executable specifications in tests.
"""

# Parsing, cleaning, counting and scoring shared by the statements below.
COLLOCATION_STEPS_SQL = r"""
WITH recs AS (SELECT DISTINCT src_file, rec_key, corpus, line FROM gram_records),
fields AS (SELECT src_file, rec_key, corpus, line, string_split(line, chr(9)) AS p FROM recs),
split AS (
  SELECT *, string_split(regexp_replace(coalesce(p[1], ''), ' +$', ''), ' ') AS w,
         CASE WHEN regexp_full_match(p[2], '[+-]?[0-9]+') THEN TRY_CAST(p[2] AS INTEGER) END AS y,
         CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS c
  FROM fields),
tagged AS (
  SELECT *, CASE WHEN len(w) < 2 THEN 'missing_word' WHEN y IS NULL THEN 'bad_year'
                 WHEN c IS NULL THEN 'bad_count' END AS reason
  FROM split),
parsed AS (
  SELECT src_file, rec_key, corpus, w[1] AS w1, w[2] AS w2, y AS year, c AS occurrences
  FROM tagged WHERE reason IS NULL),
stopwords AS (SELECT DISTINCT corpus, regexp_replace(entry, chr(13) || '$', '') AS word FROM stop_lists),
prepared AS (
  SELECT src_file, rec_key, corpus, CAST(year - year % 10 AS INTEGER) AS decade,
         lower(w1) AS w1, lower(w2) AS w2, occurrences
  FROM parsed),
clean AS (
  SELECT * FROM prepared p
  WHERE NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.corpus = p.corpus AND s.word = p.w1)
    AND NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.corpus = p.corpus AND s.word = p.w2)),
pairs AS (
  SELECT corpus, decade, w1, w2, CAST(sum(occurrences) AS BIGINT) AS c12
  FROM clean GROUP BY corpus, decade, w1, w2 HAVING sum(occurrences) > 0),
counts AS (
  SELECT *, CAST(sum(c12) OVER (PARTITION BY corpus, decade, w1) AS BIGINT) AS c1,
            CAST(sum(c12) OVER (PARTITION BY corpus, decade, w2) AS BIGINT) AS c2,
            CAST(sum(c12) OVER (PARTITION BY corpus, decade) AS BIGINT) AS n
  FROM pairs),
measures AS (
  SELECT *, ln(c12) + ln(n) - ln(c1) - ln(c2) AS pmi,
         CASE WHEN CAST(c12 AS DOUBLE) / n = 1 THEN 0.99::DOUBLE
              WHEN CAST(c12 AS DOUBLE) / n = 0 THEN 0.01::DOUBLE
              ELSE CAST(c12 AS DOUBLE) / n END AS p12
  FROM counts),
scores AS (SELECT *, -pmi / ln(p12) AS npmi FROM measures),
shares AS (
  SELECT *, sum(npmi) OVER (PARTITION BY corpus, decade) AS npmi_sum,
         CASE WHEN sum(npmi) OVER (PARTITION BY corpus, decade) <> 0
              THEN npmi / sum(npmi) OVER (PARTITION BY corpus, decade) END AS rel_npmi
  FROM scores),
selected AS (
  SELECT corpus, decade, w1, w2, npmi FROM shares
  WHERE npmi >= 0.5 OR coalesce(rel_npmi >= 0.2, false))
"""

PARSED_NGRAMS_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM parsed"

MALFORMED_RECORDS_SQL = COLLOCATION_STEPS_SQL + """
SELECT src_file, rec_key, corpus, line, reason FROM tagged WHERE reason IS NOT NULL"""

REJECTS_PER_SHARD_SQL = COLLOCATION_STEPS_SQL + """
SELECT t.corpus, t.src_file, t.reason, CAST(count(*) AS BIGINT) AS rejected, CAST(any_value(f.records) AS BIGINT) AS records
FROM tagged t JOIN (SELECT src_file, count(*) AS records FROM recs GROUP BY src_file) f USING (src_file)
WHERE t.reason IS NOT NULL GROUP BY t.corpus, t.src_file, t.reason"""

RECORD_DELIVERIES_SQL = """
SELECT src_file, rec_key, any_value(corpus) AS corpus, any_value(line) AS line,
       any_value(ingested_at) AS ingested_at, CAST(count(*) AS BIGINT) AS deliveries
FROM gram_records GROUP BY src_file, rec_key"""

STOPWORDS_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM stopwords"

FOLDED_NGRAMS_SQL = COLLOCATION_STEPS_SQL + """
SELECT src_file, rec_key, corpus, lower(w1) AS w1, lower(w2) AS w2, year, occurrences FROM parsed"""

DECADE_NGRAMS_SQL = COLLOCATION_STEPS_SQL + """
SELECT src_file, rec_key, corpus, CAST(year - year % 10 AS INTEGER) AS decade, w1, w2, occurrences FROM parsed"""

HALF_SAMPLE_SQL = COLLOCATION_STEPS_SQL + """
SELECT * FROM parsed
WHERE ('0x' || substr(md5(concat_ws(' ', '42', w1, w2, year)), 1, 8))::BIGINT < 0.5 * 4294967296"""

CLEAN_RECORDS_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM clean"

PAIR_COUNTS_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM pairs"

LEFT_COUNTS_SQL = COLLOCATION_STEPS_SQL + """
SELECT corpus, decade, w1, CAST(sum(c12) AS BIGINT) AS c1 FROM pairs GROUP BY corpus, decade, w1"""

RIGHT_COUNTS_SQL = COLLOCATION_STEPS_SQL + """
SELECT corpus, decade, w2, CAST(sum(c12) AS BIGINT) AS c2 FROM pairs GROUP BY corpus, decade, w2"""

DECADE_TOTALS_SQL = COLLOCATION_STEPS_SQL + """
SELECT corpus, decade, CAST(sum(c12) AS BIGINT) AS n, CAST(count(*) AS BIGINT) AS pairs
FROM pairs GROUP BY corpus, decade"""

COUNT_LEVELS_SQL = COLLOCATION_STEPS_SQL + """
SELECT corpus, decade, w1, w2, 'W1W2' AS level, c12 AS total FROM pairs
UNION ALL SELECT corpus, decade, w1, NULL, 'W1', CAST(sum(c12) AS BIGINT) FROM pairs GROUP BY corpus, decade, w1
UNION ALL SELECT corpus, decade, NULL, w2, 'W2', CAST(sum(c12) AS BIGINT) FROM pairs GROUP BY corpus, decade, w2
UNION ALL SELECT corpus, decade, NULL, NULL, 'N', CAST(sum(c12) AS BIGINT) FROM pairs GROUP BY corpus, decade"""

PAIRS_WITH_LEFT_SQL = COLLOCATION_STEPS_SQL + "SELECT corpus, decade, w1, w2, c12, c1 FROM counts"

PAIRS_WITH_RIGHT_SQL = COLLOCATION_STEPS_SQL + "SELECT corpus, decade, w1, w2, c12, c2 FROM counts"

PAIRS_WITH_TOTAL_SQL = COLLOCATION_STEPS_SQL + "SELECT corpus, decade, w1, w2, c12, n FROM counts"

FREQUENCY_SPECTRUM_SQL = COLLOCATION_STEPS_SQL + """
SELECT corpus, decade, c12, CAST(count(*) AS BIGINT) AS pairs FROM pairs GROUP BY corpus, decade, c12"""

COUNTS_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM counts"

PMI_SQL = COLLOCATION_STEPS_SQL + "SELECT corpus, decade, w1, w2, c12, c1, c2, n, pmi FROM measures"

JOINT_PROBABILITY_SQL = COLLOCATION_STEPS_SQL + "SELECT corpus, decade, w1, w2, c12, c1, c2, n, p12 FROM measures"

SCORES_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM scores"

NPMI_SUMS_SQL = COLLOCATION_STEPS_SQL + """
SELECT corpus, decade, sum(npmi) AS npmi_sum FROM scores GROUP BY corpus, decade"""

SHARES_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM shares"

ABSOLUTE_PASS_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM scores WHERE npmi >= 0.5"

RELATIVE_PASS_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM shares WHERE rel_npmi >= 0.2"

SELECTED_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM selected"

ORDERED_SELECTION_SQL = COLLOCATION_STEPS_SQL + """
SELECT *, CAST(row_number() OVER (PARTITION BY corpus ORDER BY decade, round(npmi, 9) DESC, w1, w2) AS BIGINT) AS position
FROM selected"""

HEBREW_SELECTION_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM selected WHERE corpus = 'heb'"

ENGLISH_SELECTION_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM selected WHERE corpus = 'eng'"

SELECTED_1900_TO_1950_SQL = COLLOCATION_STEPS_SQL + "SELECT * FROM selected WHERE decade BETWEEN 1900 AND 1950"

HEBREW_REPORT_SQL = COLLOCATION_STEPS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY decade, round(npmi, 9) DESC, w1, w2) AS BIGINT) AS position,
       CAST(decade AS VARCHAR) || chr(9) || w1 || ' ' || w2 || chr(9) || printf('%.5f', npmi) AS line
FROM selected WHERE corpus = 'heb'"""

# The half sample replaces the record set before cleaning.
HALF_CORPUS_SELECTION_SQL = COLLOCATION_STEPS_SQL.replace(
    "FROM tagged WHERE reason IS NULL)",
    "FROM tagged WHERE reason IS NULL AND corpus = 'heb' AND "
    "('0x' || substr(md5(concat_ws(' ', '42', w[1], w[2], y)), 1, 8))::BIGINT < 0.5 * 4294967296)",
) + "SELECT * FROM selected"

REQUEST_CHECKS_SQL = r"""
WITH t AS (
  SELECT request_id, lower(corpus) AS corpus,
         regexp_replace(regexp_replace(min_pmi, '^[ \t]+', ''), '[ \t]+$', '') AS a,
         regexp_replace(regexp_replace(rel_min_pmi, '^[ \t]+', ''), '[ \t]+$', '') AS b
  FROM run_requests),
v AS (
  SELECT request_id, corpus,
         CASE WHEN regexp_full_match(a, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(a AS DOUBLE)) THEN TRY_CAST(a AS DOUBLE) END AS min_npmi,
         CASE WHEN regexp_full_match(b, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(b AS DOUBLE)) THEN TRY_CAST(b AS DOUBLE) END AS min_rel_npmi
  FROM t),
r AS (
  SELECT *, CASE WHEN corpus IS NULL OR corpus NOT IN ('heb', 'eng') THEN 'bad_corpus'
                 WHEN min_npmi IS NULL THEN 'bad_min_npmi'
                 WHEN min_rel_npmi IS NULL THEN 'bad_rel_min_npmi' END AS reason
  FROM v)
SELECT request_id, corpus, reason IS NULL AS valid, min_npmi, min_rel_npmi, reason FROM r"""

THRESHOLD_SWEEP_SQL = COLLOCATION_STEPS_SQL + ", requests AS (" + REQUEST_CHECKS_SQL + """)
SELECT q.request_id, s.corpus, s.decade,
       CAST(sum(CASE WHEN s.npmi >= q.min_npmi OR coalesce(s.rel_npmi >= q.min_rel_npmi, false) THEN 1 ELSE 0 END) AS BIGINT) AS selected,
       CAST(sum(CASE WHEN s.npmi >= q.min_npmi AND NOT coalesce(s.rel_npmi >= q.min_rel_npmi, false) THEN 1 ELSE 0 END) AS BIGINT) AS absolute_only,
       CAST(sum(CASE WHEN NOT (s.npmi >= q.min_npmi) AND coalesce(s.rel_npmi >= q.min_rel_npmi, false) THEN 1 ELSE 0 END) AS BIGINT) AS relative_only,
       CAST(sum(CASE WHEN s.npmi >= q.min_npmi AND coalesce(s.rel_npmi >= q.min_rel_npmi, false) THEN 1 ELSE 0 END) AS BIGINT) AS both
FROM shares s JOIN requests q ON q.corpus = s.corpus AND q.valid
GROUP BY q.request_id, s.corpus, s.decade"""

REQUEST_SELECTIONS_SQL = COLLOCATION_STEPS_SQL + ", requests AS (" + REQUEST_CHECKS_SQL + """)
SELECT q.request_id, s.corpus, s.decade, s.w1, s.w2, s.npmi
FROM shares s JOIN requests q ON q.corpus = s.corpus AND q.valid
WHERE s.npmi >= q.min_npmi OR coalesce(s.rel_npmi >= q.min_rel_npmi, false)"""

DECADE_SUMMARY_SQL = COLLOCATION_STEPS_SQL + """
SELECT s.corpus, s.decade, CAST(r.records AS BIGINT) AS records, CAST(count(*) AS BIGINT) AS pairs,
       any_value(s.n) AS n, any_value(s.npmi_sum) AS npmi_sum, max(s.npmi) AS max_npmi,
       CAST(sum(CASE WHEN s.npmi >= 0.5 OR coalesce(s.rel_npmi >= 0.2, false) THEN 1 ELSE 0 END) AS BIGINT) AS selected
FROM shares s JOIN (SELECT corpus, decade, count(*) AS records FROM clean GROUP BY corpus, decade) r USING (corpus, decade)
GROUP BY s.corpus, s.decade, r.records"""

TOP_PAIRS_SQL = COLLOCATION_STEPS_SQL + """
SELECT corpus, decade, rank, w1, w2, c12, npmi FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY corpus, decade
                                    ORDER BY round(npmi, 9) DESC, c12 DESC, w1, w2) AS INTEGER) AS rank
  FROM scores WHERE c12 >= 10) WHERE rank <= 20"""

TRAJECTORIES_SQL = COLLOCATION_STEPS_SQL + """
SELECT corpus, w1, w2, CAST(count(DISTINCT decade) AS INTEGER) AS decades_selected,
       min(decade) AS first_decade, max(decade) AS last_decade, max(npmi) AS max_npmi
FROM selected GROUP BY corpus, w1, w2 HAVING count(DISTINCT decade) >= 3"""

EMERGING_SQL = COLLOCATION_STEPS_SQL + """
SELECT s.corpus, s.decade, s.w1, s.w2, s.npmi, p.npmi AS prev_npmi
FROM selected s
LEFT JOIN scores p ON p.corpus = s.corpus AND p.decade = s.decade - 10 AND p.w1 = s.w1 AND p.w2 = s.w2
WHERE EXISTS (SELECT 1 FROM pairs x WHERE x.corpus = s.corpus AND x.decade = s.decade - 10)
  AND NOT EXISTS (SELECT 1 FROM selected y WHERE y.corpus = s.corpus AND y.decade = s.decade - 10
                  AND y.w1 = s.w1 AND y.w2 = s.w2)"""

WORD_PARTNERS_SQL = COLLOCATION_STEPS_SQL + """,
target AS (
  SELECT w1 AS word FROM counts WHERE corpus = 'heb'
  GROUP BY w1 ORDER BY sum(c12) DESC, w1 LIMIT 1)
SELECT corpus, decade, 'left' AS role, w2 AS partner, c12, npmi FROM scores
WHERE corpus = 'heb' AND w1 = (SELECT word FROM target)
UNION ALL
SELECT corpus, decade, 'right' AS role, w1 AS partner, c12, npmi FROM scores
WHERE corpus = 'heb' AND w2 = (SELECT word FROM target)"""

STOPWORD_IMPACT_SQL = COLLOCATION_STEPS_SQL + """,
flagged AS (
  SELECT p.*, (p.src_file, p.rec_key) NOT IN (SELECT (src_file, rec_key) FROM clean) AS stopped FROM prepared p)
SELECT corpus, decade, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(CASE WHEN stopped THEN 1 ELSE 0 END) AS BIGINT) AS stopped_records,
       CAST(sum(occurrences) AS BIGINT) AS all_occurrences,
       CAST(sum(CASE WHEN stopped THEN occurrences ELSE 0 END) AS BIGINT) AS stopped_occurrences,
       CASE WHEN sum(occurrences) <> 0
            THEN CAST(sum(CASE WHEN stopped THEN occurrences ELSE 0 END) AS DOUBLE) / sum(occurrences) END AS stopped_share
FROM flagged GROUP BY corpus, decade"""

STOPLIST_ISSUES_SQL = r"""
WITH e AS (SELECT corpus, line_no, entry, regexp_replace(entry, chr(13) || '$', '') AS t FROM stop_lists),
f AS (
  SELECT *, CASE WHEN t = '' THEN 'blank'
                 WHEN regexp_matches(t, '^[ \t]|[ \t]$') THEN 'whitespace'
                 WHEN t <> lower(t) THEN 'not_lower'
                 WHEN line_no > min(line_no) OVER (PARTITION BY corpus, t) THEN 'duplicate' END AS issue
  FROM e)
SELECT corpus, line_no, entry, issue FROM f WHERE issue IS NOT NULL"""

CORPUS_PROFILE_SQL = COLLOCATION_STEPS_SQL + """
SELECT corpus, CAST(year - year % 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(occurrences) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT (lower(w1), lower(w2))) AS BIGINT) AS distinct_pairs,
       min(year) AS min_year, max(year) AS max_year, CAST(count(DISTINCT src_file) AS BIGINT) AS shards
FROM parsed GROUP BY corpus, CAST(year - year % 10 AS INTEGER)"""

BOOK_BIGRAMS_SQL = r"""
WITH v AS (SELECT DISTINCT volume_id, corpus, pub_year, body FROM volumes WHERE pub_year IS NOT NULL AND body IS NOT NULL),
lines AS (SELECT corpus, pub_year, unnest(string_split(body, chr(10))) AS line FROM v),
toks AS (SELECT corpus, pub_year, regexp_extract_all(line, '[^ \t\r]+') AS t FROM lines),
adjacent AS (
  SELECT corpus, pub_year, unnest(t[1:len(t) - 1]) AS w1, unnest(t[2:len(t)]) AS w2
  FROM toks WHERE len(t) >= 2)
SELECT corpus, CAST(pub_year AS INTEGER) AS year, w1, w2, CAST(count(*) AS BIGINT) AS occurrences
FROM adjacent GROUP BY corpus, pub_year, w1, w2"""

BOOK_SELECTION_SQL = "WITH bigrams AS (" + BOOK_BIGRAMS_SQL + ")," + COLLOCATION_STEPS_SQL.replace(
    "WITH recs AS", "recs AS"
).replace(
    """prepared AS (
  SELECT src_file, rec_key, corpus, CAST(year - year % 10 AS INTEGER) AS decade,
         lower(w1) AS w1, lower(w2) AS w2, occurrences
  FROM parsed)""",
    """prepared AS (
  SELECT NULL AS src_file, NULL AS rec_key, corpus, CAST(year - year % 10 AS INTEGER) AS decade,
         lower(w1) AS w1, lower(w2) AS w2, occurrences
  FROM bigrams)""",
) + "SELECT * FROM selected"

CONSENSUS_SQL = r"""
consensus AS (
  SELECT lower(corpus) AS corpus, decade, lower(trim(w1)) AS w1, lower(trim(w2)) AS w2,
         sum(CASE WHEN is_collocation THEN 1 ELSE 0 END) AS yes,
         sum(CASE WHEN NOT is_collocation THEN 1 ELSE 0 END) AS no
  FROM judged_pairs GROUP BY ALL HAVING yes <> no),
labels AS (SELECT corpus, decade, w1, w2, yes > no AS label FROM consensus)"""

JUDGEMENT_AGREEMENT_SQL = COLLOCATION_STEPS_SQL + "," + CONSENSUS_SQL + """
SELECT l.corpus, CAST(count(*) AS BIGINT) AS labelled,
       CAST(sum(CASE WHEN label AND s.w1 IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS tp,
       CAST(sum(CASE WHEN NOT label AND s.w1 IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS fp,
       CAST(sum(CASE WHEN label AND s.w1 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS fn,
       CAST(sum(CASE WHEN NOT label AND s.w1 IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS tn,
       CASE WHEN sum(CASE WHEN s.w1 IS NOT NULL THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN label AND s.w1 IS NOT NULL THEN 1 ELSE 0 END) * 1.0
                 / sum(CASE WHEN s.w1 IS NOT NULL THEN 1 ELSE 0 END) END AS precision,
       CASE WHEN sum(CASE WHEN label THEN 1 ELSE 0 END) > 0
            THEN sum(CASE WHEN label AND s.w1 IS NOT NULL THEN 1 ELSE 0 END) * 1.0
                 / sum(CASE WHEN label THEN 1 ELSE 0 END) END AS recall
FROM labels l LEFT JOIN selected s USING (corpus, decade, w1, w2)
GROUP BY l.corpus"""

LEARNED_THRESHOLD_SQL = COLLOCATION_STEPS_SQL + "," + CONSENSUS_SQL + """,
examples AS (SELECT l.corpus, s.npmi, l.label FROM labels l JOIN scores s USING (corpus, decade, w1, w2)),
totals AS (SELECT corpus, count(*) AS examples, sum(CASE WHEN label THEN 1 ELSE 0 END) AS positives FROM examples GROUP BY corpus),
candidates AS (SELECT DISTINCT corpus, npmi AS t FROM examples),
sweep AS (
  SELECT c.corpus, c.t,
         sum(CASE WHEN e.label AND e.npmi >= c.t THEN 1 ELSE 0 END) AS tp,
         sum(CASE WHEN NOT e.label AND e.npmi >= c.t THEN 1 ELSE 0 END) AS fp
  FROM candidates c JOIN examples e USING (corpus) GROUP BY c.corpus, c.t),
f1 AS (
  SELECT s.corpus, s.t, 2.0 * s.tp / (2 * s.tp + s.fp + (x.positives - s.tp)) AS f1, x.examples, x.positives
  FROM sweep s JOIN totals x USING (corpus) WHERE x.positives > 0)
SELECT corpus, arg_max(t, (f1, t)) AS min_npmi, max(f1) AS f1,
       CAST(any_value(examples) AS BIGINT) AS examples, CAST(any_value(positives) AS BIGINT) AS positives
FROM f1 GROUP BY corpus"""

HEAVY_PAIRS_SQL = COLLOCATION_STEPS_SQL + """
SELECT corpus, decade, w1, w2, c12 AS est_c12 FROM counts WHERE c12 >= 0.001 * n"""

USAGE_CHANGE_SQL = COLLOCATION_STEPS_SQL + """,
profile AS (
  SELECT corpus, decade, w1 AS word, 'right' AS side, w2 AS partner, npmi FROM scores WHERE npmi > 1e-9
  UNION ALL SELECT corpus, decade, w2, 'left', w1, npmi FROM scores WHERE npmi > 1e-9),
sizes AS (
  SELECT corpus, decade, word, count(*) AS partners, sqrt(sum(npmi * npmi)) AS length FROM profile GROUP BY corpus, decade, word),
common AS (
  SELECT a.corpus, a.decade, a.word, count(*) AS partners, sum(a.npmi * b.npmi) AS product
  FROM profile a JOIN profile b ON b.corpus = a.corpus AND b.decade = a.decade - 10
   AND b.word = a.word AND b.side = a.side AND b.partner = a.partner
  GROUP BY a.corpus, a.decade, a.word)
SELECT s.corpus, s.decade, s.word, CAST(s.partners AS BIGINT) AS partners, CAST(p.partners AS BIGINT) AS prev_partners,
       CAST(coalesce(c.partners, 0) AS BIGINT) AS shared_partners, coalesce(c.product / (s.length * p.length), 0) AS similarity
FROM sizes s JOIN sizes p ON p.corpus = s.corpus AND p.decade = s.decade - 10 AND p.word = s.word
LEFT JOIN common c ON c.corpus = s.corpus AND c.decade = s.decade AND c.word = s.word"""

PHRASES_SQL = "WITH chosen AS (" + BOOK_SELECTION_SQL + """),
books AS (SELECT DISTINCT volume_id, corpus, pub_year, body FROM volumes WHERE pub_year IS NOT NULL AND body IS NOT NULL),
rows AS (SELECT volume_id, corpus, pub_year, unnest(string_split(body, chr(10))) AS text,
                generate_subscripts(string_split(body, chr(10)), 1) AS line FROM books),
words AS (SELECT volume_id, corpus, CAST(pub_year - pub_year % 10 AS INTEGER) AS decade, line,
                 regexp_extract_all(lower(text), '[^ \\t\\r]+') AS t FROM rows),
couples AS (SELECT volume_id, corpus, decade, line, generate_subscripts(t[2:len(t)], 1) AS place,
                   unnest(t[1:len(t) - 1]) AS w1, unnest(t[2:len(t)]) AS w2 FROM words WHERE len(t) >= 2),
linked AS (SELECT c.*, place - row_number() OVER (PARTITION BY volume_id, line ORDER BY place) AS run
           FROM couples c SEMI JOIN chosen s ON s.corpus = c.corpus AND s.decade = c.decade AND s.w1 = c.w1 AND s.w2 = c.w2),
runs AS (SELECT volume_id, corpus, decade, first(w1 ORDER BY place) || ' ' || string_agg(w2, ' ' ORDER BY place) AS phrase, count(*) + 1 AS words
         FROM linked GROUP BY volume_id, corpus, decade, line, run)
SELECT corpus, decade, phrase, CAST(words AS INTEGER) AS words, CAST(count(*) AS BIGINT) AS occurrences,
       CAST(count(DISTINCT volume_id) AS BIGINT) AS volumes
FROM runs GROUP BY corpus, decade, phrase, words"""

MEASURES_SQL = COLLOCATION_STEPS_SQL + "," + CONSENSUS_SQL + """,
examples AS (
  SELECT corpus, label, pmi, npmi, c12::DOUBLE AS a, c1::DOUBLE AS b, c2::DOUBLE AS c, n::DOUBLE AS n
  FROM labels JOIN scores USING (corpus, decade, w1, w2)),
valued AS (
  SELECT corpus, label, 'pmi' AS measure, pmi AS v FROM examples
  UNION ALL SELECT corpus, label, 'npmi', npmi FROM examples
  UNION ALL SELECT corpus, label, 't_score', (a - b * c / n) / sqrt(a) FROM examples
  UNION ALL SELECT corpus, label, 'dice', 2 * a / (b + c) FROM examples
  UNION ALL SELECT corpus, label, 'log_likelihood', 2 * (
    a * ln(a / (b * c / n))
    + CASE WHEN b = a THEN 0 ELSE (b - a) * ln((b - a) / (b * (n - c) / n)) END
    + CASE WHEN c = a THEN 0 ELSE (c - a) * ln((c - a) / ((n - b) * c / n)) END
    + CASE WHEN n - b - c + a = 0 THEN 0 ELSE (n - b - c + a) * ln((n - b - c + a) / ((n - b) * (n - c) / n)) END) FROM examples),
couples AS (
  SELECT p.corpus, p.measure, avg(CASE WHEN abs(p.v - q.v) < 1e-7 THEN 0.5 WHEN p.v > q.v THEN 1 ELSE 0 END) AS auc
  FROM valued p JOIN valued q USING (corpus, measure) WHERE p.label AND NOT q.label GROUP BY p.corpus, p.measure)
SELECT v.corpus, v.measure, CAST(count_if(v.label) AS BIGINT) AS positives, CAST(count_if(NOT v.label) AS BIGINT) AS negatives,
       any_value(c.auc) AS auc
FROM valued v LEFT JOIN couples c USING (corpus, measure) GROUP BY v.corpus, v.measure"""

PAIR_BURSTS_SQL = COLLOCATION_STEPS_SQL + r"""
, corpus_decades AS MATERIALIZED (
  SELECT corpus, decade, any_value(n) AS n, row_number() OVER (PARTITION BY corpus ORDER BY decade) AS i
  FROM counts GROUP BY corpus, decade),
corpora AS (SELECT corpus, sum(n) AS total, ln(count(*)) AS price FROM corpus_decades GROUP BY corpus),
shares_of_all AS MATERIALIZED (
  SELECT corpus, w1, w2, sum(c12) / any_value(total) AS p, any_value(price) AS price
  FROM counts JOIN corpora USING (corpus) GROUP BY corpus, w1, w2 HAVING 2 * sum(c12) < any_value(total)),
steps AS MATERIALIZED (
  SELECT s.*, d.i, d.decade, coalesce(c.c12, 0) AS c,
         coalesce(c.c12, 0) * ln(2) + (d.n - coalesce(c.c12, 0)) * (ln(1 - 2 * p) - ln(1 - p)) AS gain
  FROM shares_of_all s JOIN corpus_decades d USING (corpus)
  LEFT JOIN counts c ON (c.corpus, c.w1, c.w2, c.decade) = (s.corpus, s.w1, s.w2, d.decade)),
states AS (
  WITH RECURSIVE best AS (
    SELECT corpus, w1, w2, 0::BIGINT AS i, 0::DOUBLE AS normal, -1e300 AS raised, '' AS as_normal, '' AS as_raised FROM shares_of_all
    UNION ALL
    SELECT s.corpus, s.w1, s.w2, s.i, greatest(normal, raised), s.gain + greatest(raised, normal - s.price),
           CASE WHEN raised > normal THEN as_raised ELSE as_normal END || 'n',
           CASE WHEN raised > normal - s.price THEN as_raised ELSE as_normal END || 'r'
    FROM best b JOIN steps s ON (s.corpus, s.w1, s.w2, s.i) = (b.corpus, b.w1, b.w2, b.i + 1))
  SELECT corpus, w1, w2, CASE WHEN raised > normal THEN as_raised ELSE as_normal END AS path
  FROM best WHERE i = (SELECT max(i) FROM corpus_decades d WHERE d.corpus = best.corpus)),
raised AS (
  SELECT s.*, s.i - row_number() OVER (PARTITION BY s.corpus, s.w1, s.w2 ORDER BY s.i) AS run
  FROM steps s JOIN states t USING (corpus, w1, w2) WHERE t.path[s.i] = 'r')
SELECT corpus, w1, w2, min(decade) AS first_decade, max(decade) AS last_decade, CAST(sum(c) AS BIGINT) AS occurrences, sum(gain) AS weight
FROM raised GROUP BY corpus, w1, w2, run"""

WORD_CLUSTERS_SQL = COLLOCATION_STEPS_SQL + r"""
, links AS MATERIALIZED (
  SELECT corpus, a, b, count(DISTINCT decade) AS weight FROM (
    SELECT corpus, decade, w1 AS a, w2 AS b FROM selected UNION ALL SELECT corpus, decade, w2, w1 FROM selected)
  WHERE a <> b GROUP BY corpus, a, b),
votes AS MATERIALIZED (
  SELECT * FROM links UNION ALL SELECT corpus, a, a, max(weight) FROM links GROUP BY corpus, a),
rounds AS (
  WITH RECURSIVE labels AS (
    SELECT DISTINCT 0 AS round, corpus, a AS word, a AS label FROM links
    UNION ALL
    SELECT round, corpus, word, label FROM (
      SELECT l.round + 1 AS round, v.corpus, v.a AS word, l.label,
             row_number() OVER (PARTITION BY v.corpus, v.a ORDER BY sum(v.weight) DESC, l.label) AS place
      FROM labels l JOIN votes v ON v.corpus = l.corpus AND v.b = l.word
      WHERE l.round < 20 GROUP BY l.round, v.corpus, v.a, l.label)
    WHERE place = 1)
  SELECT * FROM labels WHERE round = 20)
SELECT corpus, word, label AS cluster, count(*) OVER (PARTITION BY corpus, label) AS cluster_size FROM rounds"""

# Partners of each word by side, and what two words have in common.
WORD_PROFILES_SQL = COLLOCATION_STEPS_SQL + r"""
, profile AS MATERIALIZED (
  SELECT corpus, word, side, partner, sum(npmi) AS weight FROM (
    SELECT corpus, w1 AS word, 'right' AS side, w2 AS partner, npmi FROM scores
    UNION ALL SELECT corpus, w2, 'left', w1, npmi FROM scores)
  WHERE npmi > 1e-9 GROUP BY corpus, word, side, partner),
sizes AS MATERIALIZED (
  SELECT corpus, word, count(*) AS partners, sqrt(sum(weight * weight)) AS length FROM profile GROUP BY corpus, word),
alike AS MATERIALIZED (
  SELECT corpus, p.word AS a, q.word AS b, count(*) AS shared_partners, sum(p.weight * q.weight) AS product
  FROM profile p JOIN profile q USING (corpus, side, partner) WHERE p.word < q.word GROUP BY corpus, p.word, q.word),
cosines AS (
  SELECT corpus, a, b, shared_partners, product / (s.length * t.length) AS similarity, least(s.partners, t.partners) AS partners
  FROM alike JOIN sizes s USING (corpus) JOIN sizes t USING (corpus) WHERE s.word = a AND t.word = b)
"""

SIMILAR_WORDS_SQL = WORD_PROFILES_SQL + """
SELECT corpus, a AS word, b AS similar_word, shared_partners, similarity FROM cosines WHERE partners >= 5 AND similarity >= 0.3"""

SPELLING_VARIANTS_SQL = WORD_PROFILES_SQL + r"""
, used AS (
  SELECT corpus, word, CAST(sum(c12) AS BIGINT) AS n FROM (
    SELECT corpus, w1 AS word, c12 FROM counts UNION ALL SELECT corpus, w2, c12 FROM counts WHERE w2 <> w1)
  GROUP BY corpus, word),
apart AS (
  SELECT * FROM cosines
  WHERE similarity >= 0.2 AND abs(length(a) - length(b)) <= 1
    AND EXISTS (SELECT 1 FROM range(greatest(length(a), length(b))) r(i)
                WHERE (length(a) = length(b) AND left(a, i) = left(b, i) AND substr(a, i + 2) = substr(b, i + 2))
                   OR (length(a) > length(b) AND left(a, i) || substr(a, i + 2) = b)
                   OR (length(a) < length(b) AND left(b, i) || substr(b, i + 2) = a)))
SELECT corpus, CASE WHEN x.n >= y.n THEN a ELSE b END AS word, CASE WHEN x.n >= y.n THEN b ELSE a END AS variant,
       greatest(x.n, y.n) AS occurrences, least(x.n, y.n) AS variant_occurrences, shared_partners, similarity
FROM apart JOIN used x USING (corpus) JOIN used y USING (corpus) WHERE x.word = a AND y.word = b"""

NPMI_INTERVALS_SQL = COLLOCATION_STEPS_SQL + r"""
, chances AS (
  SELECT k, sum(exp(-1) / factorial(CAST(k AS INTEGER))) OVER (ORDER BY k) AS at_most FROM range(14) t(k)),
draws AS MATERIALIZED (
  SELECT r, c.*, ('0x' || substr(md5(r || ' ' || src_file || ' ' || rec_key), 1, 8))::BIGINT / 4294967296.0::DOUBLE AS u
  FROM clean c, range(1, 21) t(r)),
drawn AS (
  SELECT r, corpus, decade, w1, w2, occurrences * (SELECT count(*) FROM chances WHERE at_most <= u) AS occurrences FROM draws),
again AS (
  SELECT r, corpus, decade, w1, w2, sum(occurrences) AS c12 FROM drawn GROUP BY ALL HAVING sum(occurrences) > 0),
totals AS (
  SELECT *, sum(c12) OVER (PARTITION BY r, corpus, decade, w1) AS c1, sum(c12) OVER (PARTITION BY r, corpus, decade, w2) AS c2,
         sum(c12) OVER (PARTITION BY r, corpus, decade) AS n FROM again),
rescored AS (
  SELECT *, -(ln(c12) + ln(n) - ln(c1) - ln(c2)) / ln(CASE WHEN c12 = n THEN 0.99 ELSE c12::DOUBLE / n END) AS other FROM totals)
SELECT s.corpus, s.decade, s.w1, s.w2, any_value(npmi) AS npmi, CAST(count(r) AS INTEGER) AS samples, min(other) AS npmi_low, max(other) AS npmi_high
FROM scores s LEFT JOIN rescored t ON (t.corpus, t.decade, t.w1, t.w2) = (s.corpus, s.decade, s.w1, s.w2)
GROUP BY s.corpus, s.decade, s.w1, s.w2"""

PAIR_DISTANCES_SQL = r"""
WITH stopwords AS (SELECT DISTINCT corpus, regexp_replace(entry, chr(13) || '$', '') AS word FROM stop_lists),
lines AS (
  SELECT volume_id, corpus, CAST(pub_year - pub_year % 10 AS INTEGER) AS decade, unnest(string_split(body, chr(10))) AS line
  FROM (SELECT DISTINCT * FROM volumes) WHERE pub_year IS NOT NULL),
tokens AS (SELECT volume_id, corpus, decade, regexp_extract_all(lower(line), '[^ \t\r]+') AS t FROM lines),
pairs AS (
  SELECT volume_id, corpus, decade, d, unnest(t[1:len(t) - d]) AS w1, unnest(t[1 + d:len(t)]) AS w2
  FROM tokens, range(1, 6) r(d) WHERE len(t) > d),
kept AS (
  SELECT * FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM stopwords s WHERE s.corpus = p.corpus AND s.word IN (p.w1, p.w2)))
SELECT corpus, decade, w1, w2, count(*) AS occurrences, count(*) FILTER (d > 1) AS apart, count(DISTINCT volume_id) AS volumes,
       avg(d) AS mean_distance, stddev_pop(d) AS distance_sd, CAST(min(d) FILTER (d = peak) AS INTEGER) AS peak_distance
FROM (SELECT *, first_value(d) OVER (PARTITION BY corpus, decade, w1, w2 ORDER BY n DESC, d) AS peak
      FROM (SELECT *, count(*) OVER (PARTITION BY corpus, decade, w1, w2, d) AS n FROM kept))
GROUP BY corpus, decade, w1, w2"""

JUDGEMENTS_AS_OF_SQL = COLLOCATION_STEPS_SQL + r"""
, judged AS MATERIALIZED (
  SELECT judgement_id, lower(corpus) AS corpus, decade, lower(trim(w1, e' \t\n\r\x0b\x0c')) AS w1,
         lower(trim(w2, e' \t\n\r\x0b\x0c')) AS w2, is_collocation, judged_at FROM judged_pairs),
arrived AS MATERIALIZED (
  SELECT c.*, g.ingested_at FROM clean c JOIN (SELECT DISTINCT src_file, rec_key, ingested_at FROM gram_records) g USING (src_file, rec_key)),
early AS (
  SELECT t.corpus, t.decade, t.judged_at, a.w1, a.w2, sum(a.occurrences) AS c12
  FROM (SELECT DISTINCT corpus, decade, judged_at FROM judged) t
  JOIN arrived a ON a.corpus = t.corpus AND a.decade = t.decade AND a.ingested_at <= t.judged_at
  GROUP BY ALL HAVING sum(a.occurrences) > 0),
totals AS (
  SELECT *, sum(c12) OVER (PARTITION BY corpus, decade, judged_at, w1) AS c1, sum(c12) OVER (PARTITION BY corpus, decade, judged_at, w2) AS c2,
         sum(c12) OVER (PARTITION BY corpus, decade, judged_at) AS n FROM early)
SELECT j.judgement_id, j.corpus, j.decade, j.w1, j.w2, j.is_collocation, CAST(t.c12 AS BIGINT) AS c12_then,
       -(ln(t.c12) + ln(t.n) - ln(t.c1) - ln(t.c2)) / ln(CASE WHEN t.c12 = t.n THEN 0.99 ELSE t.c12::DOUBLE / t.n END) AS npmi_then,
       s.c12 AS c12_now, s.npmi AS npmi_now
FROM judged j
LEFT JOIN totals t ON (t.corpus, t.decade, t.judged_at, t.w1, t.w2) = (j.corpus, j.decade, j.judged_at, j.w1, j.w2)
LEFT JOIN scores s ON (s.corpus, s.decade, s.w1, s.w2) = (j.corpus, j.decade, j.w1, j.w2)"""

CONCORDANCE_SQL = "WITH chosen AS (" + BOOK_SELECTION_SQL + r"""),
bodies AS (
  SELECT volume_id, corpus, CAST(pub_year - pub_year % 10 AS INTEGER) AS decade, string_split(body, chr(10)) AS lines
  FROM (SELECT DISTINCT * FROM volumes) WHERE pub_year IS NOT NULL),
tokens AS (
  SELECT volume_id, corpus, decade, line_no, regexp_extract_all(lines[line_no], '[^ \t\r]+') AS t
  FROM (SELECT *, unnest(range(1, len(lines) + 1)) AS line_no FROM bodies)),
places AS (SELECT *, unnest(range(1, len(t))) AS position FROM tokens)
SELECT p.corpus, p.decade, c.w1, c.w2, volume_id, CAST(line_no AS INTEGER) AS line_no, CAST(position AS INTEGER) AS position,
       array_to_string(t[greatest(position - 5, 1):position + 6], ' ') AS context
FROM places p JOIN chosen c ON (c.corpus, c.decade, c.w1, c.w2) = (p.corpus, p.decade, lower(t[position]), lower(t[position + 1]))"""

VOLUME_DATING_SQL = COLLOCATION_STEPS_SQL + r"""
, books AS (SELECT DISTINCT * FROM volumes),
lefts AS MATERIALIZED (SELECT corpus, decade, w1, sum(c12) AS c1 FROM pairs GROUP BY ALL),
candidates AS (
  SELECT corpus, decade, sum(c1) AS n, (SELECT count(DISTINCT w1) FROM lefts o WHERE o.corpus = l.corpus) AS v FROM lefts l GROUP BY corpus, decade),
evidence AS MATERIALIZED (
  SELECT volume_id, corpus, word, count(*) AS times
  FROM (SELECT volume_id, corpus, lower(unnest(regexp_extract_all(body, '[^ \t\r\n]+'))) AS word FROM books)
  WHERE (corpus, word) IN (SELECT (corpus, w1) FROM lefts) GROUP BY ALL),
likelihoods AS (
  SELECT volume_id, c.decade, sum(times * ln((coalesce(c1, 0) + 1)::DOUBLE / (n + v)::DOUBLE)) AS score
  FROM evidence e JOIN candidates c USING (corpus) LEFT JOIN lefts l ON (l.corpus, l.decade, l.w1) = (e.corpus, c.decade, e.word)
  GROUP BY volume_id, c.decade),
ranked AS (SELECT *, row_number() OVER (PARTITION BY volume_id ORDER BY round(score, 7) DESC, decade) AS place FROM likelihoods)
SELECT volume_id, corpus, CAST(pub_year - pub_year % 10 AS INTEGER) AS stated_decade, a.decade AS estimated_decade,
       a.score - b.score AS margin, CAST(coalesce((SELECT sum(times) FROM evidence e WHERE e.volume_id = v.volume_id), 0) AS BIGINT) AS tokens
FROM books v LEFT JOIN (SELECT * FROM ranked WHERE place = 1) a USING (volume_id) LEFT JOIN (SELECT * FROM ranked WHERE place = 2) b USING (volume_id)"""
