"""CSV files give back what was written."""

from fieldlab.session import scratch_dir
from fieldlab.sources.delimited import read_inferred, read_text_columns, write_csv


def test_text_survives_csv(spark):
    # Deliberately awkward made-up text.
    odd = [None, "", " ", " a ", ",", '"', '""', 'a"b', "\\", "\\N", "\\\\N", "\\n", "a\nb", "a\r\nb", "\r", "\n", "é漢😀", "#x", "null", "a,\"b\"\n,c", "\t"]
    rows = [(i, text, odd[-i - 1]) for i, text in enumerate(odd)]
    folder = scratch_dir(spark, "csv")
    write_csv(spark.createDataFrame(rows, "id long, a string, b string").repartition(3), folder, rows_per_file=5)
    back = read_text_columns(spark, folder)
    assert sorted((int(r.id), r.a, r.b) for r in back.collect()) == rows
    assert dict(read_inferred(spark, folder).dtypes)["id"] in ("int", "bigint")
