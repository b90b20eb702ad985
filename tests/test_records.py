import pytest

from rivulet.functions.json import parse_record, render_map
from rivulet.operators import records
from rivulet.sources.tables import SENSOR_LINE_SCHEMA, TOPIC_SCHEMA


def topic_df(spark, values):
    rows = [(None, None if v is None else v.encode("utf-8") if isinstance(v, str) else v, "t", 0, i, None, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


# Made-up triple lines for the test, malformed ones included.
TRIPLES = [
    ("ann,a,1", ("ann", "a", 1)),
    ("bo,b,2,extra", ("bo", "b", 2)),
    (",,3", ("", "", 3)),
    ("cy,c,+4", ("cy", "c", 4)),
    ("di,d", "too_few_fields"),
    ("di,d,", "too_few_fields"),
    ("", "too_few_fields"),
    (",,,", "too_few_fields"),
    ("ed,e, 5", "bad_integer"),
    ("ed,e,2147483648", "bad_integer"),
    ("ed,e,-2147483648", ("ed", "e", -2147483648)),
    ('"f,g",h,6', "bad_integer"),
    ("x,y,7\r", "bad_integer"),
    ("x,y,1234567890123456789012345", "bad_integer"),
    ("x,y,٣", "bad_integer"),
    (None, "null_value"),
]


def test_triples_split_validate_and_quarantine(spark):
    df = topic_df(spark, [line for line, _ in TRIPLES])
    good = {r.offset: (r.name, r.alias, r.id) for r in records.parse_triples(df).collect()}
    bad = {r.offset: r.reason for r in records.triple_rejects(df).collect()}
    for i, (_, expected) in enumerate(TRIPLES):
        assert (good.get(i) if isinstance(expected, tuple) else bad.get(i)) == expected, TRIPLES[i]
    assert len(good) + len(bad) == len(TRIPLES)


def test_triples_fail_mode_quotes_the_line(spark):
    df = topic_df(spark, ["ann,a,1", "di,d"])
    with pytest.raises(Exception, match="di,d"):
        records.parse_triples(df, on_error="fail").collect()


# Made-up sensor lines for the test, malformed ones included.
SENSORS = [
    ("porch-7,1700000000,19.4", ("porch-7", 1700000000, 19.4)),
    ("a,1, 24.1 ", ("a", 1, 24.1)),
    ("a,1,25,3", ("a", 1, 25.0)),
    ("a,1,1e3", ("a", 1, 1000.0)),
    ("a,1,NaN", ("a", 1, "nan")),
    ("a,1,-Infinity", ("a", 1, float("-inf"))),
    ("a,-5,1.5d", ("a", -5, 1.5)),
    ("a,1,n/a", "bad_temperature"),
    ("a,1,inf", "bad_temperature"),
    ("a,1,", "too_few_fields"),
    ("", "too_few_fields"),
    ("a, 1772409600,20", "bad_timestamp"),
    ("a,1772409600000,20", ("a", 1772409600000, 20.0)),
    ("a,1.5,20", "bad_timestamp"),
    ("A,1,2\r", ("A", 1, 2.0)),
]


def test_sensor_lines(spark):
    df = spark.createDataFrame([(i, None, v) for i, (v, _) in enumerate(SENSORS)], SENSOR_LINE_SCHEMA)
    good = {r.seq: (r.name, r.ts, "nan" if r.temperature != r.temperature else r.temperature)
            for r in records.parse_sensor_lines(df).collect()}
    bad = {r.seq: r.reason for r in records.sensor_rejects(df).collect()}
    for i, (_, expected) in enumerate(SENSORS):
        assert (good.get(i) if isinstance(expected, tuple) else bad.get(i)) == expected, SENSORS[i]


# Made-up records for the test, including malformed ones.
JSON_CASES = [
    ('{"source":"a","t":25,"ok":true}', {"source": "a", "t": "25", "ok": "true"}, "{ok=true, source=a, t=25}"),
    ('{"source":"a","t":1.50}', {"source": "a", "t": "1.5"}, "{source=a, t=1.5}"),
    ('{"source":"a","x":3e2}', {"source": "a", "x": "300.0"}, "{source=a, x=300.0}"),
    ('{"source":"a","e":{"x": 1, "y": [1, 2]}}', {"source": "a", "e": '{"x":1,"y":[1,2]}'}, None),
    ('{"source":"a","t":null}', {"source": "a", "t": None}, "{source=a, t=null}"),
    ('{source:"b",t:1}', {"source": "b", "t": "1"}, None),
    ('{"a":1,"a":2}', {"a": "2"}, None),
    ('{"m":"x\\ny\\u00e9"}', {"m": "x\nyé"}, None),
    ("{}", {}, "{}"),
    ('{"":1,"\U0001f600":2}', {"": "1", "\U0001f600": "2"}, "{\U0001f600=2, =1}"),
]
NOT_OBJECTS = ["oops", "[1, 2]", "42", "", "null", '"s"', '{"source":"a"', '{"a":1} x']


def test_json_records(spark):
    df = topic_df(spark, [c[0] for c in JSON_CASES] + NOT_OBJECTS + [None])
    parsed = {r.offset: r.attrs for r in records.parse_json_records(df).collect()}
    for i, (_, attrs, _) in enumerate(JSON_CASES):
        assert parsed[i] == attrs
    rendered = {r.offset: r.text for r in records.render_records(records.parse_json_records(df)).collect()}
    for i, (_, _, text) in enumerate(JSON_CASES):
        if text is not None:
            assert rendered[i] == text
    rejects = {r.offset: r.reason for r in records.json_parse_rejects(df).collect()}
    n = len(JSON_CASES)
    assert rejects == {**{n + k: "not_object" for k in range(len(NOT_OBJECTS))}, n + len(NOT_OBJECTS): "null_value"}


def test_invalid_utf8_becomes_replacement_character(spark):
    df = topic_df(spark, [b'{"s":"a\xffb"}'])
    assert records.decode_topic(df).first().value_text == '{"s":"a�b"}'


def test_json_field_inventory(spark):
    df = topic_df(spark, ['{"source":"a","t":1}', '{"source":"a","t":null}', '{"t":2}', '{"source":null}'])
    got = {(r.source, r.field): (r.records, r.nulls)
           for r in records.json_field_inventory(records.parse_json_records(df)).collect()}
    assert got == {("a", "source"): (2, 0), ("a", "t"): (2, 1), (None, "t"): (1, 0), (None, "source"): (1, 1)}


def test_functions_are_plain_expressions(spark):
    df = spark.createDataFrame([('{"b":1,"a":null}',)], "v string")
    out = df.select(render_map(parse_record(df.v)).alias("t"))
    assert "PythonUDF" not in out._jdf.queryExecution().executedPlan().toString()
    assert out.first().t == "{a=null, b=1}"


def test_late_records_on_made_up_offsets(spark):
    from datetime import datetime, timedelta, timezone

    from rivulet.operators.topics import late_records
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)

    def row(partition, offset, minutes):
        # made-up message rows: only position and producer time matter here
        return (None, b"{}", "t", partition, offset, t0 + timedelta(minutes=minutes), 0)
    rows = [row(0, 1, 10), row(0, 2, 5), row(0, 2, 5), row(0, 3, 9.5), row(0, 7, 30), row(0, 8, 28.5),
            row(1, 1, 100), row(1, 2, 1)]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    got = {(r.partition, r.offset): r.late_ms for r in late_records(df, lag_ms=60_000, offsets_per_block=2).collect()}
    # offset 2 is 5 minutes behind offset 1 (its copy counts once); offset 3 is 30 s behind - not late;
    # offset 8 is 90 s behind offset 7; partitions are judged apart
    assert got == {(0, 2): 300_000, (0, 8): 90_000, (1, 2): 5_940_000}


def test_repeated_names_and_text_after_the_object(spark):
    from pyspark.sql import functions as F
    from rivulet.functions.json import parse_record
    texts = ['{"t":1,"u":2,"t":9}', '{"a":1} {"b":2}', '{"a":1}}', '{"a":1},{"b":2}', ' {} ', '{"a":[1,{"b":2}]}', "[1]", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, value string")
    found = rows.select("n", F.map_entries(parse_record(F.col("value"))).alias("e")).orderBy("n").collect()
    assert [None if r.e is None else [tuple(x) for x in r.e] for r in found] == [
        [("u", "2"), ("t", "9")], None, None, None, [], [("a", '[1,{"b":2}]')], None, None]
