"""JSON field extraction and lenient casts on hand-made rows."""

from pyspark.sql import functions as F

from tidepool.operators import flatten


def _payloads(spark, texts):
    rows = [(i, f"u{i}", "page_view", None, t, None, None) for i, t in enumerate(texts)]
    schema = ("id bigint, user_id string, event_type string, ts timestamp_ntz, payload string, "
              "metadata string, user_attributes string")
    return spark.createDataFrame(rows, schema)


def test_field_rules(spark):
    texts = [
        '{"page":"/a","page":"/b"}',          # repeated key: first value
        '{"page":"/a"',                       # truncated: not an object
        'null',                               # literal null
        '[{"page":"/a"}]',                    # array
        '{"page":null}',                      # JSON null
        '{"Page":"/a"}',                      # keys are case-sensitive
        '{"page":{"b": 1}}',                  # nested value kept as compact JSON
        '{"page":" /Cart "}',                 # text kept exactly
        '{"page":"/a"} trailing',             # not a well-formed object
        None,
        '{"page":"/a"}\n\t ',                 # white space around it is fine
        '{"page":"/a"} }',                    # more than one object's text
        '{"page":"/a"}{"page":"/b"}',
        '{"page":"/a"},{"page":"/b"}',
        "{'page':'/a'}",                      # not JSON quotes
        '{"page":\'/a\'}',
    ]
    out = flatten.flatten_payload(_payloads(spark, texts)).orderBy("id").collect()
    pages = [r["payload_page"] for r in out]
    assert pages == ["/a", None, None, None, None, None, '{"b":1}', " /Cart ", None, None,
                     "/a", None, None, None, None, None]


def test_text_after_the_object_is_malformed(spark):
    texts = ['{"page":"/a"}]', '{"page":"/a"},0', '{"page":"/a"},null', '{"page":"/a"}']
    out = flatten.flatten_payload(_payloads(spark, texts)).orderBy("id").collect()
    assert [r["payload_page"] for r in out] == [None, None, None, "/a"]


def test_repeats_inside_a_value_leave_the_other_fields(spark):
    out = flatten.flatten_payload(_payloads(spark, ['{"page":{"b":1,"b":2},"duration_ms":7}'])).first()
    assert (out["payload_page"], out["payload_duration_ms"]) == ('{"b":1,"b":2}', 7)


def test_only_wanted_fields_are_looked_up(spark, capsys):
    flatten.flatten_payload(_payloads(spark, ['{"page":"/a"}'])).select("payload_duration_ms").explain()
    plan = capsys.readouterr().out
    assert "$[0].duration_ms" in plan and "$[0].page" not in plan


def test_values_are_kept_as_written(spark):
    cases = {
        '{"page":null,"page":"/b"}': None, '{"page":"/b","page":null}': "/b", '{"page":"null","page":1}': "null",
        '{"page":1.10}': "1.10", '{"page":12345678901234567890.10}': "12345678901234567890.10", '{"page":-8.20e3}': "-8.20e3",
        '{"page":{"a": 1.10, "b": [null, "x: 2.50, \\" 3.0", 2.50]}}': '{"a":1.10,"b":[null,"x: 2.50, \\" 3.0",2.50]}',
        '{"x":"1.10","page":"1.10"}': "1.10", '{"page":true}': "true",
        '{"page":"/' + "é1.0" * 5000 + '","page":2}': "/" + "é1.0" * 5000,
    }
    plan = flatten.flatten_payload(_payloads(spark, list(cases)))
    assert [r["payload_page"] for r in plan.orderBy("id").collect()] == list(cases.values())


def test_numbers_round_half_away_and_reject_bad_text(spark):
    values = ['12.5', '-12.5', '1234.5', '8.2e3', '"49.99"', '12.345', '3000000000',
              '123456789.99', '"n/a"', '"NaN"', '""', 'true', '-812', '1.005']
    texts = ['{"duration_ms":%s,"value":%s}' % (v, v) for v in values]
    out = flatten.flatten_payload(_payloads(spark, texts)).orderBy("id").collect()
    durations = [r["payload_duration_ms"] for r in out]
    amounts = [None if r["payload_value"] is None else str(r["payload_value"]) for r in out]
    assert durations == [13, -13, 1235, 8200, 50, 12, None, 123456790, None, None, None, None,
                         -812, 1]
    assert amounts == ["12.50", "-12.50", "1234.50", "8200.00", "49.99", "12.35", None, None,
                       None, None, None, None, "-812.00", "1.01"]


def test_gold_keeps_every_row_and_fails_on_wide_id(spark):
    df = _payloads(spark, ['{"page":"/x"}', '{"page":"/x"}'])
    assert flatten.gold_events(df).count() == 2
    wide = df.withColumn("id", F.lit(3_000_000_000).cast("bigint"))
    try:
        flatten.gold_events(wide).collect()
    except Exception as exc:  # the job must fail, not truncate the id
        assert "does not fit int" in str(exc)
    else:
        raise AssertionError("an id outside int must fail the job")


def test_quarantine_reasons(spark):
    texts = ['{"duration_ms":"n/a","value":5}', '{"page":"/a"', 'null', '{"duration_ms":null}']
    rows = flatten.gold_cast_quarantine(_payloads(spark, texts)).orderBy("id").collect()
    got = [(r["id"], r["json_key"], r["reason"], r["raw"]) for r in rows]
    assert got == [(0, "duration_ms", "bad_value", "n/a"),
                   (1, None, "malformed", '{"page":"/a"'),
                   (2, None, "malformed", "null")]
