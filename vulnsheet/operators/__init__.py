"""Generic DataFrame operators for nested data, usable with ``df.transform``."""

from vulnsheet.operators.nested import (
    drop_null_rows,
    drop_strict,
    drop_tolerant,
    explode_list,
    filter_family,
    flatten_structs,
    prefix_columns,
    slice_records,
    unnest_path,
    unnest_records,
)
