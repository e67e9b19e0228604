import os

from qualis.__main__ import main
from tests.conftest import tables


def test_quality_run_from_config_files(spark, scratch):
    config = f"{scratch}/CONTACT/Config"
    os.makedirs(config)
    with open(f"{config}/sources.csv", "w") as h:
        h.write("sql_statement,table_name,database_name,where_clause\n")
        h.write('"SELECT * FROM crm.contacts",contacts,crm,"source_system = \'WEB\'"\n')
    with open(f"{config}/fields_rules.csv", "w") as h:
        # Made-up rules for the test.
        h.write("id;columnName;checkUniqueness;validityRule;validityRuleDescription\n")
        h.write("1;contact_id;1;;\n")
        h.write("2;email;1;email LIKE '%@%';Has an at sign\n")
        h.write("3;balance;0;balance >= 0;Not overdrawn\n")
    contacts = f"{tables('sf0.001')}/contacts.parquet"
    assert main(["quality-run", scratch, "CONTACT", "--stamp", "20240102_030405006", "--table", f"contacts={contacts}"]) == 0
    run = f"{scratch}/CONTACT/Executions/20240102_030405006"
    summary = spark.read.option("header", "true").csv(f"{run}/summary")
    assert summary.count() == 3
    invalid = spark.read.option("header", "true").csv(f"{run}/invalid_records")
    assert set(r["columnName"] for r in invalid.collect()) <= {"email", "balance"}
    assert os.path.isdir(f"{run}/invalid_records_top")
