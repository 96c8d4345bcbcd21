import json

from quarry.plans.events import jobs

# Made-up properties: whole objects, other values, cut and trailing text.
TEXTS = [
    None, "", " ", "{}", '{"k": 1}', ' {"k":7}\n', '{"k":1} x', '{"k":1}{"k":2}', '{"k":1},{"k":2}', '{"k":1}]', '{"k":1}}',
    '{"k":1}] [', '{"k":1}} {', "[1]", "3", "null", '"k"', '{"k":1,}', '{"k":1', '{"a":1,"a":2}', '{"a":{"k":1,"k":2}}',
    '{"a":{"k":1}}', '{"K":4}', '{"k":"5"}', '{"k":null}', '{"k":true}', '{"k":1.0}', '{"k":1e3}', '{"k":-5}',
    '{"k":9223372036854775807}', '{"k":9223372036854775808}', '{"k":-9223372036854775808}', '{"k":[1]}', "{'k':1}",
    '{"k":01}', '{"k":1}//c', '{"k":"\u00e9"}', "x",
]


def properties(text):
    """The object that a text holds, or None."""
    def unique(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError
        return dict(pairs)
    try:
        found = json.loads(text, object_pairs_hook=unique)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def expected(text):
    k = (properties(text) or {}).get("k") if text is not None else None
    return k if type(k) is int and -2**63 <= k < 2**63 else None


def test_properties_equal_plain_python(spark, scratch_dir):
    rows = [(i % 30, text, 1.5) for i, text in enumerate(TEXTS + TEXTS[:9])]
    kept, aside = jobs.write_typed_events(spark.createDataFrame(rows, "event_id bigint, props string, value double"),
                                          scratch_dir + "/events")
    order = lambda row: tuple((v is not None, v) for v in row)
    fine = [(i, value, expected(text)) for i, text, value in rows if text is None or properties(text) is not None]
    assert sorted(map(tuple, kept.collect()), key=order) == sorted(fine, key=order)
    assert sorted(map(tuple, aside.collect())) == sorted(
        (i, text) for i, text, _ in rows if text is not None and properties(text) is None)


def test_all_events_are_kept_or_set_aside(spark, sf001, odd):
    for data_dir in (sf001, odd):
        events = spark.read.parquet(f"{data_dir}/events.parquet")
        found = jobs.event_properties(spark, data_dir)
        assert found.columns == ["event_id", "ts", "user_id", "event_type", "value", "k"]
        assert found.count() == events.count()
        assert found.where("k is null").count() == events.where("props is null").count()
