"""Employee record schema and grouping keys."""

from rostermill.rules import EMAIL, PHONE, POSITIVE_INT
from rostermill.schema import Field, Kind, RecordSchema

# The seven employee fields and their header aliases. If a feed's only date is a birth date, it is
# loaded as the hire date; to reject such feeds instead, declare a schema without the two
# birth-date aliases.
EMPLOYEES = RecordSchema(
    (
        Field(
            "employee_id",
            ("index", "user_id", "id", "emp_id", "employeeid"),
            rules=(POSITIVE_INT,),
        ),
        Field("first_name", ("first",)),
        Field("last_name", ("last",)),
        Field("email", ("email_address",), rules=(EMAIL,)),
        Field("job_title", ("title", "role")),
        Field(
            "phone_number",
            ("phone", "telephone", "cell"),
            required=False,
            rules=(PHONE,),
        ),
        Field(
            "hire_date",
            ("date_of_birth", "birth_date", "hired", "hired_date"),
            kind=Kind.DATE,
        ),
    )
)

FIELDS = EMPLOYEES.names

# Non-key attributes: every field except ``employee_id``.
DETAIL_FIELDS = FIELDS[1:]

# Identifies a batch, which is one full snapshot of a source's employees.
BATCH_KEY = ("source_id", "batch_no")

# Composite key: each source assigns its own employee IDs, so they are unique only within a source.
EMPLOYEE_KEY = ("source_id", "employee_id")
