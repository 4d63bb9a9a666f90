"""Remove common export artefacts from quarantined rows and revalidate them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_replace

from rostermill.employees import EMPLOYEES
from rostermill.operators.checks import ERRORS_COLUMN, with_validation_errors
from rostermill.operators.validation import Validation
from rostermill.schema import RecordSchema
from rostermill.storage.outputs import write_tables
from rostermill.storage.scratch import materialize

# A value that fully matches its field's regex is replaced by the first capture group. The patterns
# cover IDs formatted as floats, phone numbers with an extension, and dates with a time component.
EXPORT_ARTEFACTS = {
    "employee_id": r"([0-9]+)\.0+",
    "phone_number": r"([0-9+(). -]*[0-9]) ?(?:x|ext\.) ?[0-9]+",
    "hire_date": r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T][0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def repair_quarantined(
    quarantine: DataFrame,
    metadata_columns: Sequence[str],
    schema: RecordSchema = EMPLOYEES,
    artefact_patterns: Mapping[str, str] = EXPORT_ARTEFACTS,
) -> Validation:
    """Repair and revalidate quarantined rows, adding ``repairs``, the number of values changed per row."""
    repaired_columns = {
        name: regexp_replace(name, rf"\A{pattern}\z", "$1")
        for name, pattern in artefact_patterns.items()
    }
    change_flags = [
        (~value.eqNullSafe(col(name))).cast("int")
        for name, value in repaired_columns.items()
    ]
    repaired = quarantine.drop(ERRORS_COLUMN).withColumns(
        {"repairs": sum(change_flags, lit(0)), **repaired_columns}
    )
    return Validation(
        with_validation_errors(repaired, schema), schema, tuple(metadata_columns)
    )


def recover_quarantined(
    quarantine: DataFrame, metadata_columns: Sequence[str], output_dir: str
) -> Validation:
    """Write the rows recovered by :func:`repair_quarantined` to ``records`` and the rest to ``quarantine``."""
    validation = repair_quarantined(quarantine, metadata_columns)
    validation = replace(validation, rows=materialize(validation.rows))
    write_tables(
        output_dir, records=validation.records, quarantine=validation.quarantine
    )
    return validation
