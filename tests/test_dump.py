from parkwatch.operators import dump as dp

from .fixtures import dump_lines


def test_parse_by_attribute_name(spark):
    lines = dump_lines(spark)
    items = {r.line_no: r for r in dp.dump_to_table(lines).collect()}
    assert sorted(items) == [1, 2, 3]
    assert items[3].location == "Gate: B, east" and items[3].violationCode is None
    assert items[1].ttl == 1432001
    rejects = dp.dump_rejects(lines).collect()
    assert [(r.line_no, r.reason) for r in rejects] == [(4, "no attribute")]
    assert [r.line_no for r in dp.dump_alerts(dp.dump_to_table(lines)).collect()] == [1]
    assert [r.line_no for r in dp.dump_alert_lines(lines).collect()] == [1]


def test_odd_lines(spark):
    odd = [
        "{id={S: a,}, id={S: b,}, droneId={S: 1,}, location={S: x,}, time={S: t,}}",
        "{droneId={S: 1,}, location={S: x,}, time={S: t,}}",
        "{ttl={N: soon,}, time={S: t,}, location={S: x,}, droneId={S: 1,}, id={S: k,}}",
        "{ttl={N: 5,}, time={S: t,}, location={S: y,}, droneId={S: 1,}, id={S: k,}, extra={S: z,}}",
        "",
        "{violationCode={S: 666,}, droneId={S: 1",
    ]
    lines = dump_lines(spark, odd)
    reasons = {r.line_no: r.reason for r in dp.dump_rejects(lines).collect()}
    assert reasons == {1: "repeated attribute", 2: "missing id", 5: "no attribute", 6: "missing id"}
    items = {r.line_no: r for r in dp.dump_to_table(lines).collect()}
    assert items[3].ttl is None and items[4].ttl == 5
    recovered = dp.recover_table(dp.dump_to_table(lines)).collect()
    assert [(r.id, r.seq, r.location) for r in recovered] == [("k", 4, "y")]
    assert [r.line_no for r in dp.dump_alert_lines(lines).collect()] == [6]
