"""The command-line steps, run in this process against a scratch folder."""

import os

import pytest

from ledgerline import cli
from ledgerline.plans.spec import SpecError
from ledgerline.sources import readers


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_steps_run_alone_from_their_stages(spark, scratch):
    _write(f"{scratch}/raw/x/a.csv", "ssn,acct_num,gender,dob\ns,1,F,2020-01-01\ns,1,F,2020-01-01\n,2,M,bad\n")
    cli.main(["extract", "--input_path", f"{scratch}/raw", "--output_path", f"{scratch}/s1"])
    cli.main(["transform", "--input_path", f"{scratch}/s1", "--output_path", f"{scratch}/s2"])
    out = cli.main(["load", "--input_path", f"{scratch}/s2", "--output_path", f"{scratch}/pub"])
    assert [tuple(r) for r in readers.scan_stage(spark, out).collect()] == [("s", "1", 1, "2020-01-01")]


def test_spec_mode_and_validation(spark, scratch):
    _write(f"{scratch}/raw/a.csv", "ssn,dob\ns,2020-13-01\n")
    _write(f"{scratch}/spec.yaml", f"""# made-up tenant spec for the test
dataSource:
  sourceLocation: "{scratch}/raw"
  AWSIAMRole: ignored
  sourceDataType: CSV
  destinationLocation: "{scratch}/out"
  targetDataType: Parquet
transformSpecs:
  - udfName: sanitize_date
    returnType: string
    features: [dob, DOB]
""".replace("\n", "\r\n"))
    cli.main(["extract", "--input_path", f"{scratch}/raw", "--output_path", f"{scratch}/s1",
              "--config_path", f"{scratch}/spec.yaml"])
    cli.main(["transform", "--input_path", f"{scratch}/s1", "--output_path", f"{scratch}/s2",
              "--config_path", f"{scratch}/spec.yaml"])
    assert [tuple(r) for r in readers.scan_stage(spark, f"{scratch}/s2").collect()] == [("s", "0000-00-00")]
    _write(f"{scratch}/bad.yaml", f"dataSource:\n  sourceLocation: {scratch}/raw\n  sourceDataType: json\n"
                                  f"  destinationLocation: {scratch}/o2\n  targetDataType: csv\n")
    with pytest.raises(SpecError):
        cli.main(["extract", "--input_path", f"{scratch}/raw", "--output_path", f"{scratch}/s3",
                  "--config_path", f"{scratch}/bad.yaml"])
    assert not os.path.exists(f"{scratch}/s3")


def test_spec_command_runs_end_to_end(spark, scratch):
    _write(f"{scratch}/raw/a.csv", "ssn,dob\ns,2020-01-01\nt,\n")
    _write(f"{scratch}/spec.yaml", f"""# made-up tenant spec for the test
dataSource:
  sourceLocation: "{scratch}/raw"
  sourceDataType: csv
  destinationLocation: "{scratch}/out"
  targetDataType: CSV
transformSpecs:
  - udfName: sanitize_date
    returnType: string
    features: [dob]
""")
    dest = cli.main(["spec", "--config_path", f"{scratch}/spec.yaml", "--stage_root", f"{scratch}/st"])
    from ledgerline.sources.sinks import read_csv_exact
    assert sorted(tuple(r) for r in read_csv_exact(spark, dest).collect()) == [
        ("s", "2020-01-01"), ("t", "0000-00-00")]
    with pytest.raises(SystemExit):
        cli.main(["load", "--input_path", f"{scratch}/st/transformed"])


def test_spec_with_a_shipped_function_and_its_own_locations(spark, scratch):
    # A made-up user package with one function.
    _write(f"{scratch}/shouting_udfs/__init__.py", "")
    _write(f"{scratch}/shouting_udfs/shout.py", "def shout(value):\n    return None if value is None else value.upper()\n")
    _write(f"{scratch}/raw/a.csv", "id,name\n1,ann\n2,\n")
    _write(f"{scratch}/spec.yaml", f"""# made-up tenant spec for the test
dataSource:
  sourceLocation: "{scratch}/raw"
  sourceDataType: csv
  destinationLocation: "{scratch}/out"
  targetDataType: parquet
transformSpecs:
  - udfFile: shouting_udfs
    udfName: shout
    returnType: string
    features: [name]
""")
    spec = ["--config_path", f"{scratch}/spec.yaml", "--package", f"{scratch}/shouting_udfs"]
    cli.main(["extract", "--output_path", f"{scratch}/s1", *spec])
    cli.main(["transform", "--input_path", f"{scratch}/s1", "--output_path", f"{scratch}/s2", *spec])
    out = cli.main(["load", "--input_path", f"{scratch}/s2", *spec])
    assert out == f"{scratch}/out"
    assert sorted(tuple(r) for r in readers.scan_parquet(spark, out).collect()) == [("1", "ANN"), ("2", None)]
    with pytest.raises(SystemExit):
        cli.main(["transform", "--output_path", f"{scratch}/s3", *spec])
