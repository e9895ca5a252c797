"""CSV files loaded by their header.  The files, malformed lines included, are made up for the test."""

from saleslake.sources.by_header import load_by_header

STRAIGHT = '''order_id,payment_sequential,payment_type,payment_installments,payment_value
o1,1,card,1,30.50
o2,1,"gift, card",,12.5-
o3,1,card,1,5.00,x
,one," ",1,5.00
'''
MOVED = '''\ufeffpayment_value,Payment Installments,payment_type,payment_sequential,order_id,currency_code
30.50,1,card,1,o1,EUR
7.00,1,"said ""hi""",2,o4,
7.00,1,card,2,o5,EUR,x
'''


def test_columns_bind_by_name_and_malformed_lines_are_kept(spark, tmp_path):
    (tmp_path / "a.csv").write_text(STRAIGHT)
    (tmp_path / "b.csv").write_text(MOVED)
    loaded, malformed = load_by_header(spark, str(tmp_path), "payments")
    assert loaded.columns[:5] == ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"]
    assert sorted(tuple(r)[:5] for r in loaded.collect()) == [("o1", 1, "card", 1, 30.5), ("o1", 1, "card", 1, 30.5), ("o4", 2, 'said "hi"', 1, 7.0)]
    found = {(r.record_id, r.failure_reason, r.raw_line) for r in malformed.collect()}
    assert found == {
        ("o2", "bad_value", 'o2,1,"gift, card",,12.5-'), ("o3", "field_count", "o3,1,card,1,5.00,x"),
        (None, "bad_value", ',one," ",1,5.00'), ("o5", "field_count", "7.00,1,card,2,o5,EUR,x")}


def test_a_line_is_parsed_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text(STRAIGHT)
    for rows in load_by_header(spark, str(tmp_path), "payments"):
        assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_csv(") == 1
