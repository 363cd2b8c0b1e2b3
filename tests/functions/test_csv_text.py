"""Round-trip tests for CSV decoding, using Python's CSV writer as the reference."""

from hypothesis import given, settings
from hypothesis import strategies as st

from marketgraph.sources.exports import EDGE_FILE, VERTEX_FILE, decode_exports
from tests.support.marketplace import as_csv, at, make_df
from tests.support.tables import assert_same_rows, rows_of

FIELDS = st.text(',"\r\n\\ #aé🏡\0\uffff', max_size=6)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(records=st.lists(st.tuples(FIELDS, FIELDS, FIELDS), min_size=40, max_size=80))
def test_arbitrary_records_round_trip(spark, records):
    files = [
        (1, 7, VERTEX_FILE, at(0), as_csv([("id", "type", "label"), *records])),
        (2, 7, EDGE_FILE, at(0), "src,dst,relationship"),
    ]
    graph = decode_exports(make_df(spark, files, "export_files"))
    expected = [(7, *(field or None for field in record)) for record in records]
    assert_same_rows(rows_of(graph.vertices), expected)
    assert graph.edges.isEmpty()
