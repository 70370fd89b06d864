"""Reference SQL (DuckDB dialect) stating what each job returns, for testing the Spark plans.

Each constant reads the input tables as views named after them (``videos``, ``tag_vectors``, ...)
and computes the same rows as the job of the same name, by the plainest means SQL offers: window
functions for "latest" and "top k", and an all-pairs join for similarity. They are meant for small
data folders; the Spark jobs are the ones built for scale.
"""

from __future__ import annotations

# Clean catalog: non-null ids, null tag elements removed, tagged rows only, then the latest crawl.
CLEAN = """
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id
                                 ORDER BY save_date DESC NULLS LAST, created_time DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (list_filter(tags, lambda x: x IS NOT NULL) AS tags)
          FROM videos WHERE item_id IS NOT NULL) t
    WHERE len(tags) > 0) r
  WHERE rn = 1)"""

DOCS = CLEAN + """,
docs AS (SELECT item_id AS id, title, tags, watch, duration_s, uploader, description FROM clean)"""

# Item vectors: per-dimension sum of the tag vectors, divided by the tag count (unknown tags count).
VECTORS = DOCS + """,
tv AS (SELECT word, CAST(unnest(vector) AS DOUBLE) AS v, generate_subscripts(vector, 1) AS i FROM tag_vectors),
dims AS (SELECT DISTINCT i FROM tv),
ex AS (SELECT id, unnest(tags) AS tag FROM docs),
sums AS (SELECT ex.id, tv.i, sum(tv.v) AS v FROM ex JOIN tv ON tv.word = ex.tag GROUP BY ex.id, tv.i),
grid AS (SELECT docs.id, len(docs.tags) AS n, dims.i FROM docs CROSS JOIN dims),
vectors AS (SELECT g.id, list(coalesce(s.v, 0.0) / g.n ORDER BY g.i) AS vector
            FROM grid g LEFT JOIN sums s ON s.id = g.id AND s.i = g.i GROUP BY g.id)"""


def _cosine_pairs(vectors: str, name: str = "pairs", decimals: int | None = 4, cond: str = "a.id <> b.id") -> str:
    raw = ("list_dot_product(a.vector, b.vector) / "
           "(sqrt(list_dot_product(a.vector, a.vector)) * sqrt(list_dot_product(b.vector, b.vector)))")
    score = raw if decimals is None else f"round({raw}, {decimals}) + 0.0"
    return f""",
nz AS (SELECT id, vector FROM {vectors} WHERE list_bool_or(list_transform(vector, lambda x: x <> 0))),
{name} AS (SELECT a.id AS id, b.id AS neighbor_id, {score} AS score FROM nz a JOIN nz b ON {cond})"""


def _top(k: int, source: str = "pairs") -> str:
    return f""",
top AS (SELECT id, neighbor_id, score, CAST(rank AS INT) AS rank FROM (
          SELECT *, row_number() OVER (PARTITION BY id ORDER BY score DESC, neighbor_id) AS rank FROM {source}) r
        WHERE rank <= {k})"""


# JVM text of a 4-decimal score: scientific notation below 0.001 in magnitude.
LABEL = """(neighbor_id || '-' || CASE WHEN score <> 0 AND abs(score) < 0.001
     THEN (CASE WHEN score < 0 THEN '-' ELSE '' END) || CAST(CAST(round(abs(score) * 10000) AS INT) AS VARCHAR) || '.0E-4'
     ELSE CAST(score AS DOUBLE)::VARCHAR END)"""

LISTS = VECTORS + _cosine_pairs("vectors") + _top(20) + f""",
lists AS (SELECT id, list({LABEL} ORDER BY rank) AS sim FROM top GROUP BY id)"""

PREDICT = """
pred AS (SELECT r.user_id, r.item_id, r.rating, r.rated_at,
                CAST(list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS FLOAT) AS prediction
         FROM ratings r JOIN user_factors u ON u.id = r.user_id JOIN item_factors i ON i.id = r.item_id)"""

TITLES = """
tl AS (SELECT line_id, regexp_replace(line, '\\r$', '') AS t FROM title_lines),
tp AS (SELECT line_id, t, regexp_extract(t, '^([^,]*)', 1) AS f0,
              CASE WHEN strpos(t, ',') > 0 THEN substr(t, strpos(t, ',') + 1) END AS rest
       FROM tl WHERE length(t) > 0),
title_rows AS (SELECT line_id, CAST(f0 AS BIGINT) AS item_id,
                 CASE WHEN rest LIKE '"%' THEN replace(regexp_extract(rest, '^"((?:[^"]|"")*)"', 1), '""', '"')
                      ELSE regexp_extract(rest, '^([^,]*)', 1) END AS title
               FROM tp WHERE regexp_matches(f0, '^[0-9]+$') AND rest IS NOT NULL),
titles AS (SELECT item_id, arg_max(title, line_id) AS title FROM title_rows GROUP BY item_id)"""

REQUESTED = """
requested AS (SELECT DISTINCT s.user_id FROM serve_requests s
              WHERE s.user_id IN (SELECT user_id FROM ratings) AND s.user_id IN (SELECT id FROM user_factors))"""


def _dot_top(k: int, users: str = "user_factors") -> str:
    return f"""
scores AS (SELECT u.id AS user_id, i.id AS item_id,
                  list_dot_product(CAST(u.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS s
           FROM {users} u CROSS JOIN item_factors i),
ranked AS (SELECT user_id, CAST(rank AS INT) AS rank, item_id, CAST(s AS FLOAT) AS score FROM (
             SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, item_id) AS rank FROM scores) r
           WHERE rank <= {k})"""


CATALOG_READ = "SELECT * FROM videos"

TAGGED_ITEMS = """
SELECT * REPLACE (list_filter(tags, lambda x: x IS NOT NULL) AS tags) FROM videos
WHERE len(list_filter(tags, lambda x: x IS NOT NULL)) > 0"""

DEDUPE_ITEMS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id
                               ORDER BY save_date DESC NULLS LAST, created_time DESC NULLS LAST) AS rn
  FROM videos WHERE item_id IS NOT NULL) r
WHERE rn = 1"""

CATALOG_CLEAN = f"WITH {CLEAN} SELECT * FROM clean"

CATALOG_QUALITY = f"""
WITH {CLEAN},
c AS (SELECT count(*) AS n_rows,
             count(*) FILTER (WHERE item_id IS NULL) AS n_null_id,
             count(*) FILTER (WHERE item_id IS NOT NULL
                              AND coalesce(len(list_filter(tags, lambda x: x IS NOT NULL)), 0) = 0) AS n_untagged,
             (SELECT count(*) FROM clean) AS n_items
      FROM videos)
SELECT n_rows, n_null_id, n_untagged, n_items, n_rows - n_null_id - n_untagged - n_items AS n_superseded FROM c"""

ITEM_DOCUMENTS = f"WITH {DOCS} SELECT * FROM docs"

TRIAL_ITEMS = f"WITH {DOCS} SELECT * FROM docs ORDER BY id LIMIT 1000"

TRENDING = f"""
WITH {CLEAN}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY watch DESC NULLS LAST, item_id) AS INT) AS rank, item_id, title, watch
  FROM clean WHERE save_date = (SELECT max(save_date) FROM clean)) t
WHERE rank <= 3"""

TRENDING_WINDOW = f"""
WITH {CLEAN},
days AS (SELECT DISTINCT save_date FROM clean WHERE save_date IS NOT NULL ORDER BY save_date DESC LIMIT 7),
ranked AS (SELECT row_number() OVER (ORDER BY watch DESC NULLS LAST, item_id) AS rank, item_id, title, watch, save_date
           FROM clean WHERE save_date IN (SELECT save_date FROM days))
SELECT CAST(rank AS INTEGER) AS rank, item_id, title, watch, save_date FROM ranked WHERE rank <= 3"""

TRENDING_BY_DAY = f"""
WITH {CLEAN}
SELECT * FROM (
  SELECT save_date,
         CAST(row_number() OVER (PARTITION BY save_date ORDER BY watch DESC NULLS LAST, item_id) AS INT) AS rank,
         item_id, title, watch
  FROM clean WHERE save_date IS NOT NULL) t
WHERE rank <= 3"""

STALE_DOCUMENTS = f"""
WITH {CLEAN}
SELECT id, title FROM index_docs d WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.item_id = d.id)"""

TAG_VOCABULARY = f"""
WITH {CLEAN}
SELECT tag, count(*) AS n_occurrences, count(DISTINCT item_id) AS n_items
FROM (SELECT item_id, unnest(tags) AS tag FROM clean) t GROUP BY tag"""

UNKNOWN_TAGS = f"""
WITH {CLEAN},
vocab AS (SELECT tag, count(DISTINCT item_id) AS n_items FROM (SELECT item_id, unnest(tags) AS tag FROM clean) t GROUP BY tag)
SELECT tag, n_items FROM vocab WHERE tag NOT IN (SELECT word FROM tag_vectors)"""

EMBED_ITEMS = f"WITH {VECTORS} SELECT id, vector FROM vectors"

VECTOR_NORMS = """
SELECT word, sqrt(list_sum(list_transform(vector, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm
FROM tag_vectors"""

ITEM_PAIR_SCORES = (f"WITH {VECTORS}" + _cosine_pairs("vectors", cond="a.id < b.id")
                    + "\nSELECT id AS id_a, neighbor_id AS id_b, score FROM pairs")

TAG_PAIR_SCORES = ("WITH words AS (SELECT word AS id, CAST(vector AS DOUBLE[]) AS vector FROM tag_vectors)"
                   + _cosine_pairs("words") + "\nSELECT id AS word, neighbor_id AS other, score FROM pairs")

TOP_K_SIMILAR = f"WITH {VECTORS}" + _cosine_pairs("vectors") + _top(20) + "\nSELECT * FROM top"

TOP_K_SIMILAR_IDS = (f"WITH {VECTORS}" + _cosine_pairs("vectors", decimals=None) + _top(21)
                     + "\nSELECT id, list(neighbor_id ORDER BY rank) AS sim FROM top GROUP BY id")

NEIGHBOR_LISTS = f"WITH {LISTS} SELECT id, sim FROM lists"

TAG_NEIGHBORS = ("WITH words AS (SELECT word AS id, CAST(vector AS DOUBLE[]) AS vector FROM tag_vectors)"
                 + _cosine_pairs("words") + _top(20)
                 + "\nSELECT id AS word, neighbor_id AS neighbor, score, rank FROM top")

ITEM_FACTOR_NEIGHBORS = ("WITH f AS (SELECT id, CAST(features AS DOUBLE[]) AS vector FROM item_factors)"
                         + _cosine_pairs("f") + _top(20)
                         + "\nSELECT id AS item_id, neighbor_id, score, rank FROM top")

PUBLISHED_NEIGHBORS = """
SELECT id, CAST(pos AS INT) AS rank, split_part(label, '-', 1) AS neighbor_id,
       CASE WHEN strpos(label, '-') > 0 THEN TRY_CAST(substr(label, strpos(label, '-') + 1) AS DOUBLE) END AS score
FROM (SELECT id, unnest(sim) AS label, generate_subscripts(sim, 1) AS pos FROM index_docs) t
WHERE label IS NOT NULL"""

RELATED_ITEMS_FIXED_JOB = f"WITH {LISTS} SELECT docs.*, lists.sim FROM docs JOIN lists ON lists.id = docs.id"

RELATED_ITEMS_ALL_DOCUMENTS = (f"WITH {LISTS} SELECT docs.*, coalesce(lists.sim, CAST([] AS VARCHAR[])) AS sim "
                               "FROM docs LEFT JOIN lists ON lists.id = docs.id")

INDEX_UPSERT = f"""
WITH {DOCS}
SELECT id, title, tags, watch, duration_s, uploader, description, CAST(NULL AS VARCHAR[]) AS sim FROM docs
UNION ALL
SELECT id, title, tags, watch, duration_s, uploader, CAST(NULL AS VARCHAR) AS description, sim
FROM index_docs WHERE id NOT IN (SELECT id FROM docs)"""

INDEX_GROWTH = f"""
WITH {DOCS},
c AS (SELECT (SELECT count(DISTINCT id) FROM index_docs) AS n_before,
             (SELECT count(*) FROM (SELECT id FROM index_docs UNION SELECT id FROM docs) u) AS n_after)
SELECT n_before, n_after, n_after - n_before AS n_added FROM c"""

NEIGHBOR_CHURN = f"""
WITH {LISTS},
batch AS (SELECT docs.id, lists.sim FROM docs JOIN lists ON lists.id = docs.id),
old AS (SELECT DISTINCT id, split_part(label, '-', 1) AS nid
        FROM (SELECT id, unnest(sim) AS label FROM index_docs) t WHERE label IS NOT NULL),
new AS (SELECT DISTINCT id, split_part(label, '-', 1) AS nid FROM (SELECT id, unnest(sim) AS label FROM batch) t),
ids AS (SELECT DISTINCT id FROM index_docs WHERE id IN (SELECT id FROM batch))
SELECT ids.id,
       CAST((SELECT count(*) FROM old o JOIN new n ON o.id = n.id AND o.nid = n.nid WHERE o.id = ids.id) AS INT) AS n_kept,
       CAST((SELECT count(*) FROM new n WHERE n.id = ids.id
             AND NOT EXISTS (SELECT 1 FROM old o WHERE o.id = n.id AND o.nid = n.nid)) AS INT) AS n_added,
       CAST((SELECT count(*) FROM old o WHERE o.id = ids.id
             AND NOT EXISTS (SELECT 1 FROM new n WHERE n.id = o.id AND n.nid = o.nid)) AS INT) AS n_dropped
FROM ids"""

RATING_DOCS_INGEST = """
SELECT doc_id, CAST(json_extract(body, '$.userId') AS BIGINT) AS user_id,
       CAST(json_extract(body, '$.movieId') AS BIGINT) AS item_id,
       CAST(CAST(json_extract(body, '$.rating') AS DOUBLE) AS FLOAT) AS rating
FROM rating_docs
WHERE json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.userId') IN ('UBIGINT', 'BIGINT')
  AND json_type(body, '$.movieId') IN ('UBIGINT', 'BIGINT')
  AND json_type(body, '$.rating') IN ('UBIGINT', 'BIGINT', 'DOUBLE')"""

TITLE_LINES_INGEST = f"WITH {TITLES} SELECT line_id, item_id, title FROM title_rows"

TITLES_CURRENT = f"WITH {TITLES} SELECT item_id, title FROM titles"

RATINGS_VALIDATE = "SELECT * FROM ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

PREDICT_RATINGS = f"WITH {PREDICT} SELECT * FROM pred"

TRAINING_RMSE = f"""
WITH {PREDICT}
SELECT count(*) AS n, sqrt(avg((CAST(prediction AS DOUBLE) - rating) * (CAST(prediction AS DOUBLE) - rating))) AS rmse
FROM pred WHERE rating IS NOT NULL"""

COLD_START_RATINGS = """
SELECT reason, count(*) AS n FROM (
  SELECT CASE WHEN u.id IS NULL AND i.id IS NOT NULL THEN 'user'
              WHEN u.id IS NOT NULL AND i.id IS NULL THEN 'item'
              WHEN u.id IS NULL AND i.id IS NULL THEN 'both' END AS reason
  FROM ratings r LEFT JOIN user_factors u ON u.id = r.user_id LEFT JOIN item_factors i ON i.id = r.item_id) t
WHERE reason IS NOT NULL GROUP BY reason"""

TOP_ITEMS_PER_USER = "WITH " + _dot_top(10) + "\nSELECT * FROM ranked"

TOP_USERS_PER_ITEM = """
WITH scores AS (SELECT i.id AS item_id, u.id AS user_id,
                       list_dot_product(CAST(i.features AS DOUBLE[]), CAST(u.features AS DOUBLE[])) AS s
                FROM item_factors i CROSS JOIN user_factors u)
SELECT item_id, CAST(rank AS INT) AS rank, user_id, CAST(s AS FLOAT) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY s DESC, user_id) AS rank FROM scores) r
WHERE rank <= 10"""

TOP_ITEMS_FOR_USERS = ("WITH " + REQUESTED + ", requested_factors AS (SELECT * FROM user_factors "
                       "WHERE id IN (SELECT user_id FROM requested))," + _dot_top(10, "requested_factors")
                       + "\nSELECT * FROM ranked")

RANKED_TITLES = ("WITH " + REQUESTED + ", requested_factors AS (SELECT * FROM user_factors "
                 "WHERE id IN (SELECT user_id FROM requested))," + _dot_top(5, "requested_factors") + "," + TITLES
                 + "\nSELECT r.user_id, r.rank, r.item_id, r.score, t.title FROM ranked r LEFT JOIN titles t ON t.item_id = r.item_id")

TITLE_LISTS_ALL_USERS = ("WITH " + _dot_top(10) + "," + TITLES + """
SELECT r.user_id, string_agg(coalesce(t.title, CAST(r.item_id AS VARCHAR)), ',' ORDER BY r.rank) AS titles
FROM ranked r LEFT JOIN titles t ON t.item_id = r.item_id GROUP BY r.user_id""")

ALS_SERVE_JOB = ("WITH " + REQUESTED + ", requested_factors AS (SELECT * FROM user_factors "
                 "WHERE id IN (SELECT user_id FROM requested))," + _dot_top(5, "requested_factors") + "," + TITLES + """
SELECT r.user_id, string_agg(coalesce(t.title, CAST(r.item_id AS VARCHAR)), ',' ORDER BY r.rank) AS titles
FROM ranked r LEFT JOIN titles t ON t.item_id = r.item_id GROUP BY r.user_id""")


RATING_ERROR_STREAM = f"""
WITH {PREDICT}
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n,
       sqrt(avg((CAST(prediction AS DOUBLE) - rating) * (CAST(prediction AS DOUBLE) - rating))) AS rmse
FROM pred WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1"""

SERVE_REQUESTS_STREAM = ("WITH " + REQUESTED + ", requested_factors AS (SELECT * FROM user_factors "
                         "WHERE id IN (SELECT user_id FROM requested))," + _dot_top(5, "requested_factors") + ","
                         + TITLES + """,
lists AS (SELECT r.user_id, string_agg(coalesce(t.title, CAST(r.item_id AS VARCHAR)), ',' ORDER BY r.rank) AS titles
          FROM ranked r LEFT JOIN titles t ON t.item_id = r.item_id GROUP BY r.user_id)
SELECT s.request_id, s.user_id, l.titles FROM serve_requests s JOIN lists l ON l.user_id = s.user_id""")


WATCH_GROWTH = """
SELECT item_id, count(*) AS n_crawls,
       arg_min(watch, (created_time, watch)) AS first_watch, arg_max(watch, (created_time, watch)) AS last_watch,
       arg_max(watch, (created_time, watch)) - arg_min(watch, (created_time, watch)) AS growth
FROM videos WHERE item_id IS NOT NULL AND created_time IS NOT NULL AND watch IS NOT NULL GROUP BY item_id"""

CRAWL_LATENESS = """
SELECT spider_name, CAST(save_date - CAST(created_time AT TIME ZONE 'UTC' AS DATE) AS INT) AS lateness_days, count(*) AS n
FROM videos WHERE save_date IS NOT NULL AND created_time IS NOT NULL GROUP BY 1, 2"""

ITEM_RATING_SUMMARY = """
SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) GROUP BY item_id"""


# The digest of a publish that took under a minute, with the default texts and page link.
DAILY_DIGEST_JOB = f"""
WITH {LISTS},
growth AS (SELECT count(*) AS n_added FROM lists WHERE id NOT IN (SELECT id FROM index_docs)),
day AS (SELECT * FROM (
          SELECT row_number() OVER (ORDER BY watch DESC NULLS LAST, item_id) AS rank, item_id, title
          FROM clean WHERE save_date = (SELECT max(save_date) FROM clean)) t WHERE rank <= 3)
SELECT 'status' AS message,
       to_json({{'messages': [{{'type': 'text', 'text': '今天的更新已經完成'}},
                              {{'type': 'text', 'text': '新增影片數量 : ' || CAST(n_added AS VARCHAR)}},
                              {{'type': 'text', 'text': '更新時間為 0 分鐘'}}]}}) AS payload
FROM growth
UNION ALL
SELECT 'trending' AS message,
       to_json({{'messages': list_concat([{{'type': 'text', 'text': '本日熱門影片 : '}}],
                 coalesce((SELECT list({{'type': 'text', 'text': coalesce(title, 'null') || ' https://example.com/page?id=' || item_id}}
                                       ORDER BY rank) FROM day), []))}}) AS payload"""


NEIGHBOR_IN_DEGREE = (f"WITH {VECTORS}" + _cosine_pairs("vectors") + _top(20) + """
SELECT nz.id AS item_id, CAST(count(top.id) AS BIGINT) AS n_lists
FROM nz LEFT JOIN top ON top.neighbor_id = nz.id GROUP BY nz.id""")


INDEX_PRUNE_JOB = f"""
WITH {CLEAN},
kept AS (SELECT * FROM index_docs d WHERE d.id IN (SELECT item_id FROM clean))
SELECT kept.* REPLACE (list_filter(sim, lambda x: x IS NOT NULL AND list_contains(ids, split_part(x, '-', 1))) AS sim)
FROM kept CROSS JOIN (SELECT list(id) AS ids FROM kept) t"""

CURRENT_RATINGS_JOB = """
WITH both_sources AS (
  SELECT user_id, item_id, rating, CAST(rated_at AS TIMESTAMP) AS rated_at FROM ratings
  UNION ALL
  SELECT CAST(json_extract(body, '$.userId') AS BIGINT), CAST(json_extract(body, '$.movieId') AS BIGINT),
         CAST(json_extract(body, '$.rating') AS DOUBLE),
         CASE WHEN json_type(body, '$.ts') IN ('UBIGINT', 'BIGINT')
              THEN make_timestamp(CAST(json_extract(body, '$.ts') AS BIGINT) * 1000000) END
  FROM rating_docs
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.userId') IN ('UBIGINT', 'BIGINT')
    AND json_type(body, '$.movieId') IN ('UBIGINT', 'BIGINT')
    AND json_type(body, '$.rating') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
SELECT user_id, item_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) AS rn
  FROM both_sources WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) t
WHERE rn = 1"""


CATALOG_HISTORY_JOB = """
WITH crawls AS (
  SELECT * FROM (SELECT item_id, created_time, title, tags,
                        row_number() OVER (PARTITION BY item_id, created_time ORDER BY save_date DESC NULLS LAST) AS rn
                 FROM videos WHERE item_id IS NOT NULL AND created_time IS NOT NULL) t WHERE rn = 1),
marked AS (
  SELECT *, CASE WHEN lag(created_time) OVER w IS NULL OR title IS DISTINCT FROM lag(title) OVER w
                   OR tags IS DISTINCT FROM lag(tags) OVER w THEN 1 ELSE 0 END AS starts
  FROM crawls WINDOW w AS (PARTITION BY item_id ORDER BY created_time)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY item_id ORDER BY created_time) AS period FROM marked),
periods AS (SELECT item_id, period, min(created_time) AS valid_from, arg_min((title, tags), created_time) AS content, count(*) AS n_crawls
            FROM numbered GROUP BY item_id, period)
SELECT item_id, valid_from, lead(valid_from) OVER (PARTITION BY item_id ORDER BY valid_from) AS valid_to,
       content[1] AS title, content[2] AS tags, n_crawls
FROM periods"""

SERVE_OUTCOMES_JOB = ("WITH " + REQUESTED + ", requested_factors AS (SELECT * FROM user_factors "
                      "WHERE id IN (SELECT user_id FROM requested))," + _dot_top(5, "requested_factors") + """,
served AS (SELECT s.request_id, r.rank, s.user_id, r.item_id, s.requested_at FROM serve_requests s JOIN ranked r ON r.user_id = s.user_id),
later AS (SELECT s.request_id, s.rank, r.rated_at, r.rating,
                 row_number() OVER (PARTITION BY s.request_id, s.rank ORDER BY r.rated_at, r.rating DESC) AS rn
          FROM served s JOIN ratings r ON r.user_id = s.user_id AND r.item_id = s.item_id AND r.rated_at > s.requested_at
          WHERE r.rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0))
SELECT s.request_id, s.rank, s.user_id, s.item_id, l.rated_at, l.rating
FROM served s LEFT JOIN later l ON l.request_id = s.request_id AND l.rank = s.rank AND l.rn = 1""")

RANKING_QUALITY_REPORT = """
WITH pairs AS (SELECT user_id, item_id, max(rated_at) AS latest FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, item_id),
placed AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY latest DESC NULLS LAST, item_id DESC) AS place,
                  count(*) OVER (PARTITION BY user_id) AS n FROM pairs),
marked AS (SELECT user_id, item_id, n > 1 AND place <= ceil(n / 5.0) AS held_out FROM placed),
held AS (SELECT user_id, item_id FROM marked WHERE held_out AND user_id IN (SELECT id FROM user_factors)),
users AS (SELECT user_id, count(*) AS n FROM held GROUP BY user_id),
popularity AS (SELECT i.id AS item_id, count(m.user_id) AS raters
               FROM item_factors i LEFT JOIN marked m ON m.item_id = i.id AND NOT m.held_out GROUP BY i.id),
candidates AS (
  SELECT u.user_id, i.id AS item_id, p.raters,
         list_dot_product(CAST(f.features AS DOUBLE[]), CAST(i.features AS DOUBLE[])) AS score
  FROM users u JOIN user_factors f ON f.id = u.user_id CROSS JOIN item_factors i JOIN popularity p ON p.item_id = i.id
  WHERE NOT EXISTS (SELECT 1 FROM marked m WHERE m.user_id = u.user_id AND m.item_id = i.id AND NOT m.held_out)),
lists AS (
  SELECT 'model' AS method, user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM candidates
  UNION ALL
  SELECT 'popular', user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY raters DESC, item_id) FROM candidates),
hits AS (SELECT l.* FROM lists l JOIN held h ON h.user_id = l.user_id AND h.item_id = l.item_id WHERE l.rank <= 10),
gains AS (SELECT method, user_id, count(*) AS n_hits, sum(1 / log2(rank + 1)) AS gain FROM hits GROUP BY method, user_id),
judged AS (SELECT m.method, u.user_id, u.n, coalesce(g.n_hits, 0) AS n_hits,
                  coalesce(g.gain, 0) / list_sum([1 / log2(r + 1) for r in range(1, least(u.n, 10) + 1)]) AS quality
           FROM (VALUES ('model'), ('popular')) m(method) CROSS JOIN users u
           LEFT JOIN gains g ON g.method = m.method AND g.user_id = u.user_id)
SELECT method, count(*) AS n_users, CAST(sum(n) AS BIGINT) AS n_held_out, CAST(sum(n_hits) AS BIGINT) AS n_hits,
       sum(n_hits) / sum(n) AS recall, avg(quality) AS ndcg
FROM judged GROUP BY method"""


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "catalog_read": CATALOG_READ,
        "catalog_quality": CATALOG_QUALITY,
        "tagged_items": TAGGED_ITEMS,
        "dedupe_items": DEDUPE_ITEMS,
        "catalog_clean": CATALOG_CLEAN,
        "item_documents": ITEM_DOCUMENTS,
        "trial_items": TRIAL_ITEMS,
        "trending": TRENDING,
        "trending_by_day": TRENDING_BY_DAY,
        "trending_window": TRENDING_WINDOW,
        "stale_documents": STALE_DOCUMENTS,
        "tag_vocabulary": TAG_VOCABULARY,
        "unknown_tags": UNKNOWN_TAGS,
        "related_items_fixed_job": RELATED_ITEMS_FIXED_JOB,
        "related_items_all_documents": RELATED_ITEMS_ALL_DOCUMENTS,
        "index_upsert": INDEX_UPSERT,
        "index_growth": INDEX_GROWTH,
        "neighbor_churn": NEIGHBOR_CHURN,
        "rating_docs_ingest": RATING_DOCS_INGEST,
        "title_lines_ingest": TITLE_LINES_INGEST,
        "titles_current": TITLES_CURRENT,
        "ratings_validate": RATINGS_VALIDATE,
        "predict_ratings": PREDICT_RATINGS,
        "training_rmse": TRAINING_RMSE,
        "cold_start_ratings": COLD_START_RATINGS,
        "top_items_per_user": TOP_ITEMS_PER_USER,
        "top_users_per_item": TOP_USERS_PER_ITEM,
        "top_items_for_users": TOP_ITEMS_FOR_USERS,
        "ranked_titles": RANKED_TITLES,
        "title_lists_all_users": TITLE_LISTS_ALL_USERS,
        "als_serve_job": ALS_SERVE_JOB,
        "daily_digest_job": DAILY_DIGEST_JOB,
        "watch_growth": WATCH_GROWTH,
        "crawl_lateness": CRAWL_LATENESS,
        "item_rating_summary": ITEM_RATING_SUMMARY,
        "index_prune_job": INDEX_PRUNE_JOB,
        "current_ratings_job": CURRENT_RATINGS_JOB,
        "catalog_history_job": CATALOG_HISTORY_JOB,
        "serve_outcomes_job": SERVE_OUTCOMES_JOB,
    }
