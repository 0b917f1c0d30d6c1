"""CSV lines written by Python's csv module split back into the same fields."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlake.functions.text import csv_fields

# Field text: letters, digits, commas, quotes, spaces and a few accents.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"xyz01$.é-')), max_size=12)


def write_line(fields: list[str], quote_all: bool) -> str:
    buf = io.StringIO()
    writer = csv.writer(buf, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL, lineterminator="")
    writer.writerow(fields)
    return buf.getvalue()


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=25))
def test_split_inverts_csv_writer(spark, rows):
    lines = []
    for i, fields in enumerate(rows):
        lines.append((write_line(fields, quote_all=i % 3 == 0), fields, i % 3 == 0))
    df = spark.createDataFrame([(line,) for line, _, _ in lines], "line string")
    got = [r[0] for r in df.select(csv_fields(F.col("line"))).collect()]
    for (line, fields, quoted), parsed in zip(lines, got):
        # An empty field is null unless it was written quoted; the writer
        # quotes a row made of one empty field.
        quoted = quoted or fields == [""]
        expected = [f if (f != "" or quoted) else None for f in fields]
        assert parsed == expected, line
