"""Tests for detecting multiline records in CSV files. All records are synthetic."""

from unittest import mock

from regulars.sources import csv_records


def test_header_and_open_quote_detection_avoids_sort_aggregate(spark, tmp_path, capsys):
    path = tmp_path / "notes.csv"
    path.write_text('id,note\n1,plain\n2,"two\nlines"\n')
    with mock.patch.object(
        csv_records, "materialise", wraps=csv_records.materialise
    ) as materialise_spy:
        header, records_df = csv_records.read_records(spark, str(path))
    assert header == "id,note"
    assert sorted(row.record for row in records_df.collect()) == [
        "1,plain",
        '2,"two\nlines"',
    ]
    materialise_spy.call_args_list[0].args[0].explain()
    plan = capsys.readouterr().out
    assert "min_by" in plan and "SortAggregate" not in plan
