"""Job specs: the YAML document a tenant uploads to describe one ETL job.

Shape (keys as tenants write them)::

    dataSource:
      sourceLocation: s3a://raw-<tenant>/landing/txn/
      AWSIAMRole: ...            # accepted and ignored
      sourceDataType: csv        # csv or parquet, any case
      destinationLocation: s3a://out-<tenant>/published/txn/
      targetDataType: parquet    # csv or parquet, any case
      owner: [addresses]         # accepted and ignored
    transformSpecs:              # ordered steps
      - udfName: sanitize_date   # function, and the module holding it
        udfFile: <package>       # optional: absent means a built-in function
        returnType: string       # see ledgerline.plans.types
        features: [trans_date, dob]

Specs are trusted input (they name code to import) but are parsed with
``yaml.safe_load``.  :func:`parse_spec_text` is the single parser; it returns a
plain record used both on the driver (one spec per run) and inside tasks, where
the uploaded specs are data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import yaml

from ledgerline.plans.types import resolve_return_type

# Columns of the parsed record, as a Spark DDL schema.
SPEC_RECORD_DDL = (
    "yaml_ok boolean, source_location string, source_type string, "
    "destination_location string, target_type string, owners array<string>, "
    "steps array<struct<udf_name:string, udf_file:string, declared:string, "
    "spark_type:string, features:array<string>>>"
)


def _text(value) -> str | None:
    """A scalar YAML value as text; None for null, empty strings and collections."""
    if value is None or isinstance(value, (dict, list)):
        return None
    text = value if isinstance(value, str) else str(value)
    return text if text != "" else None


def _text_keep_empty(value) -> str | None:
    if value is None or isinstance(value, (dict, list)):
        return None
    return value if isinstance(value, str) else str(value)


def _text_list(value) -> list[str]:
    if value is None:
        return []
    if not isinstance(value, list):
        value = [value]
    return [v if isinstance(v, str) else str(v) for v in value if v is not None]


def _declared_type(step: dict) -> str | None:
    """The returnType as text: "null" for a YAML null, None when the key is absent."""
    if "returnType" not in step:
        return None
    value = step["returnType"]
    if value is None:
        return "null"
    return value if isinstance(value, str) else str(value)


class _TextDates(yaml.SafeLoader):
    """Loads dates as the text they are, so an impossible one is no error."""


_TextDates.yaml_implicit_resolvers = {
    first: [(tag, pattern) for tag, pattern in found if tag != "tag:yaml.org,2002:timestamp"]
    for first, found in yaml.SafeLoader.yaml_implicit_resolvers.items()}


def load_yaml_mapping(text: str) -> dict | None:
    """The document as a mapping, or None when it is not valid YAML or not a mapping."""
    try:
        doc = yaml.load(text, _TextDates)
    except (yaml.YAMLError, ValueError, TypeError, RecursionError):
        return None
    return doc if isinstance(doc, dict) else None


def parse_spec_text(text: str | None) -> dict:
    """Parse one spec document into a plain record (see ``SPEC_RECORD_DDL``).

    Steps come without their ``spark_type``, which Spark resolves.
    """
    doc = load_yaml_mapping(text) if isinstance(text, str) else None
    if doc is None:
        return {"yaml_ok": False, "source_location": None, "source_type": None,
                "destination_location": None, "target_type": None, "owners": None,
                "steps": None}
    source = doc.get("dataSource")
    source = source if isinstance(source, dict) else {}
    raw_steps = doc.get("transformSpecs")
    if raw_steps is None:
        raw_steps = []
    elif not isinstance(raw_steps, list):
        raw_steps = [raw_steps]
    steps = []
    for item in raw_steps:
        item = item if isinstance(item, dict) else {}
        steps.append({
            "udf_name": _text_keep_empty(item.get("udfName")),
            "udf_file": _text_keep_empty(item.get("udfFile")),
            "declared": _declared_type(item),
            "spark_type": None,
            "features": _text_list(item.get("features")),
        })
    return {
        "yaml_ok": True,
        "source_location": _text(source.get("sourceLocation")),
        "source_type": _text(source.get("sourceDataType")),
        "destination_location": _text(source.get("destinationLocation")),
        "target_type": _text(source.get("targetDataType")),
        "owners": _text_list(source.get("owner")),
        "steps": steps,
    }


@dataclass
class Step:
    udf_name: str | None
    udf_file: str | None
    declared: str | None
    spark_type: str | None
    features: list[str] = field(default_factory=list)


@dataclass
class JobSpec:
    """A parsed spec, for running one job from the driver.  Parsing needs an active session."""

    source_location: str | None
    source_type: str | None
    destination_location: str | None
    target_type: str | None
    owners: list[str]
    steps: list[Step]

    @classmethod
    def from_text(cls, text: str) -> "JobSpec":
        record = parse_spec_text(text)
        if not record["yaml_ok"]:
            raise SpecError("invalid_yaml", "the spec is not a valid YAML mapping")
        steps = [Step(**{**s, "spark_type": resolve_return_type(s["declared"])}) for s in record["steps"]]
        return cls(record["source_location"], record["source_type"],
                   record["destination_location"], record["target_type"],
                   record["owners"], steps)

    @classmethod
    def from_path(cls, spark, path: str) -> "JobSpec":
        """Load a spec from any filesystem Spark can read."""
        from ledgerline.sources.fs import read_text
        text = read_text(spark, path)
        if text is None:
            raise FileNotFoundError(path)
        return cls.from_text(text)


class SpecError(ValueError):
    """A spec that cannot run; ``code`` names the first failing check."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code
