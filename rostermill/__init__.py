"""Rostermill: ingestion and data quality for employee feeds, on Apache Spark."""

import sys

from pyspark import cloudpickle

from rostermill.employees import EMPLOYEES
from rostermill.operators.conform import MissingColumnsError
from rostermill.operators.validation import Validation, validate
from rostermill.rules import EMAIL, PHONE, POSITIVE_INT, Rule, email_allowing, matches
from rostermill.schema import Field, Kind, RecordSchema
from rostermill.session import build_session

# Pickle the few helpers that run in Python workers by value, so the package does not have to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "EMAIL",
    "EMPLOYEES",
    "PHONE",
    "POSITIVE_INT",
    "Field",
    "Kind",
    "MissingColumnsError",
    "RecordSchema",
    "Rule",
    "Validation",
    "build_session",
    "email_allowing",
    "matches",
    "validate",
]
