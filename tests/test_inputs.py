"""Inputs that are easily lost or misread: new files, odd workbooks, odd names."""

import io
import logging
import zipfile

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from qualis.operators.integrity import repeated_rows
from qualis.operators.validation import _expected_errors
from qualis.sources.catalog import bind_tables
from qualis.sources.config import read_rules_csv


def test_files_added_after_binding_are_read(spark, scratch):
    path = f"{scratch}/rows"
    for n, total in ((5, 5), (7, 12)):
        spark.range(n).write.mode("append").parquet(path)
        bind_tables(spark, "bound", {"rows": path})
        assert spark.table("bound.rows").count() == total


def test_binding_leaves_managed_tables_alone(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS bound")
    spark.range(3).write.mode("overwrite").saveAsTable("bound.managed")
    with pytest.raises(ValueError, match="no external table"):
        bind_tables(spark, "bound", {"managed": "/nowhere"})
    assert spark.table("bound.managed").count() == 3
    spark.sql("DROP TABLE bound.managed")


def test_config_without_a_column_is_rejected(spark, scratch):
    with open(f"{scratch}/rules.csv", "w") as f:
        f.write("id;columnName;checkUniqueness;Rule;validityRuleDescription\n1;a;1;a > 0;\n")
    with pytest.raises(ValueError, match="validityRule"):
        read_rules_csv(spark, f"{scratch}/rules.csv", "X")


def test_analysis_errors_stay_as_they_are_after_validation(spark):
    with _expected_errors():
        logging.getLogger("DataFrameQueryContextLogger")
    with pytest.raises(AnalysisException):
        spark.range(1).select("unknown").collect()


ODD_ROWS = "<row><c><v>1</v></c><c><v>2</v></c></row><row/><row><c/><c><v>3</v></c></row>"


def odd_workbook(rows: str = ODD_ROWS) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')
    return data.getvalue()


def test_an_empty_table_has_no_repeated_rows(spark):
    assert tuple(repeated_rows(spark.range(0)).first())[1:] == (0, 0, 0, 0)
