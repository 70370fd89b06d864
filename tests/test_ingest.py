import pytest

from affinity.sources import ratings as rs


def test_rating_documents(spark):
    # Made-up exported documents, including deliberately broken ones.
    docs = [
        ("d1", '{"userId":1,"movieId":2,"rating":4}'),
        ("d2", ' {"movieId":3, "userId":1, "rating":4.5, "ts":1}\n'),
        ("d3", '{"userId":"1","movieId":2,"rating":4}'),
        ("d4", '{"userId":1,"movieId":2,"rating":"4.5"}'),
        ("d5", '{"userId":1,"movieId":2,"rating":4'),
        ("d6", '{"userId":null,"movieId":2,"rating":4}'),
        ("d7", '{"movieId":2,"rating":4}'),
        ("d8", '{"userId":1,"movieId":2.0,"rating":1}'),
        ("d9", '{"userId":1,"movieId":2,"rating":4}'),
    ]
    valid, bad = rs.parse_rating_documents(spark.createDataFrame(docs, "doc_id string, body string"))
    assert sorted(map(tuple, valid.collect())) == [("d1", 1, 2, 4.0), ("d2", 1, 3, 4.5), ("d9", 1, 2, 4.0)]
    reasons = {r.doc_id: r.reason for r in bad.collect()}
    assert reasons == {"d3": "wrong_type", "d4": "wrong_type", "d5": "unparsable", "d6": "missing_field",
                       "d7": "missing_field", "d8": "wrong_type"}


def test_title_lines(spark):
    lines = [(0, "movieId,title,genres"), (1, '2,"Say ""Hi"" (2001)",Comedy'), (2, "1218"), (3, ""),
             (4, '981,"Sengezal, The (1989)",Comedy|War'), (5, "42427a,Bad (1959)"), (6, "11910,Plain,Drama\r"),
             (7, "2,Second title,Drama"), (8, "79609,Extra,Action,extra")]
    valid, bad = rs.parse_title_lines(spark.createDataFrame(lines, "line_id bigint, line string"))
    got = {r.line_id: (r.item_id, r.title) for r in valid.collect()}
    assert got == {1: (2, 'Say "Hi" (2001)'), 4: (981, "Sengezal, The (1989)"), 6: (11910, "Plain"),
                   7: (2, "Second title"), 8: (79609, "Extra")}
    assert {r.line_id for r in bad.collect()} == {0, 2, 5}
    current = {r.item_id: r.title for r in rs.current_titles(valid).collect()}
    assert current[2] == "Second title"


def test_ratings_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, 10, 4.0, None), (2, 20, None, None), (1, 10, 4.0, None)],
                               "user_id bigint, item_id bigint, rating double, rated_at timestamp")
    path = rs.write_ratings_csv(df, f"{scratch}/ratings")
    back = rs.read_ratings_csv(spark, path)
    assert back.dtypes == [("user_id", "int"), ("item_id", "int"), ("rating", "double")]
    assert sorted(map(tuple, back.collect()), key=str) == sorted([(1, 10, 4.0), (2, 20, None), (1, 10, 4.0)], key=str)


def test_titles_csv_unescapes_doubled_quotes(spark, scratch):
    path = f"{scratch}/titles.csv"
    with open(path, "w") as f:
        f.write('2,"Say ""Hi"" (2001)",Comedy\n3,Plain,Drama\n')
    assert sorted(map(tuple, rs.read_titles_csv(spark, path).collect())) == [(2, 'Say "Hi" (2001)'), (3, "Plain")]


def test_validate_ratings(spark):
    df = spark.createDataFrame([(1, 1, 0.5), (1, 2, 5.0), (1, 3, None), (1, 4, 5.5), (1, 5, 0.0), (1, 5, 0.5)],
                               "user_id bigint, item_id bigint, rating double")
    usable, bad = rs.validate_ratings(df)
    assert usable.count() == 3
    assert sorted((r.item_id, r.reason) for r in bad.collect()) == [(3, "null_rating"), (4, "bad_rating"), (5, "bad_rating")]


def test_a_document_is_parsed_once(spark):
    docs = spark.createDataFrame([("d", "{}")], "doc_id string, body string")
    plan = rs.tag_rating_documents(docs, half_stars=True)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1 and "from_json" not in plan


def test_positional_rows_of_any_length(spark, scratch):
    with open(f"{scratch}/ratings.csv", "w") as file:
        file.write('1,2,3.5,x,"y"\n2,3\n"3","4",5\n4,5,\n')
    assert sorted(map(tuple, rs.read_ratings_csv(spark, scratch).collect())) == [(1, 2, 3.5), (2, 3, None), (3, 4, 5.0), (4, 5, None)]
    with open(f"{scratch}/ratings.csv", "a") as file:
        file.write("x,1,2\n 5,1,2\n")
    found = rs.read_ratings_csv(spark, scratch, mode="PERMISSIVE").filter("user_id is null").count()
    assert found == 2
    with pytest.raises(Exception, match="malformed CSV"):
        rs.read_ratings_csv(spark, scratch).collect()
