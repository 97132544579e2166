"""Helper for comparing query results, ignoring row order."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def diff_dataframes(actual: pa.Table, expected: pa.Table) -> list[str]:
    """Return messages describing how ``actual`` differs from ``expected``.

    Only the columns in ``expected`` are compared. Floats use a tolerance to allow for summation rounding error.
    """
    if actual.num_rows != expected.num_rows:
        return [f"{actual.num_rows} rows instead of {expected.num_rows}"]
    actual = actual.select(expected.column_names)
    expected = expected.cast(
        pa.schema([field.with_nullable(True) for field in actual.schema])
    )
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    differences = []
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                equal_nan=True,
            )
        else:
            matches = pc.coalesce(
                pc.equal(actual_col, expected_col),
                pc.and_(actual_col.is_null(), expected_col.is_null()),
            ).to_numpy()
        if not matches.all():
            index = int(matches.argmin())
            first_mismatch = (
                actual.select(actual.column_names[:2]).slice(index, 1).to_pylist()[0]
            )
            differences.append(
                f"{field.name} differs in {(~matches).sum()} rows: {actual_col[index]} instead of {expected_col[index]} at {first_mismatch}"
            )
    return differences
