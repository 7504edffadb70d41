"""Finding a value's bin among sorted edges."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.sqltext import double, quoted


def _binary_search_sql(
    value: str, edges: Sequence[str], comparison: str, first: int = 0
) -> str:
    """Write a binary search as nested conditions, which stay inside generated code."""
    if not edges:
        return str(first)
    middle = len(edges) // 2
    upper = _binary_search_sql(
        value, edges[middle + 1 :], comparison, first + middle + 1
    )
    lower = _binary_search_sql(value, edges[:middle], comparison, first)
    return f"IF({value} {comparison} {edges[middle]}, {upper}, {lower})"


def _bin_index_expr(value: str, edges: Sequence[str], right_closed: bool) -> Column:
    search = _binary_search_sql(quoted(value), edges, ">" if right_closed else ">=")
    return F.expr(f"IF({quoted(value)} IS NULL, NULL, {search})")


def bin_index(
    value: str, inner_edges: Sequence[float], right_closed: bool = True
) -> Column:
    """Number the bin of column ``value`` from 0; null stays null.

    With ``right_closed`` a value on an edge belongs to the bin below it, otherwise to the one above.
    """
    return _bin_index_expr(value, [double(edge) for edge in inner_edges], right_closed)


def bin_index_from_array(
    value: str, inner_edges: str, max_edges: int, right_closed: bool = True
) -> Column:
    """Like :func:`bin_among`, for an array column of up to ``max_edges`` edges."""
    return _bin_index_expr(
        value,
        [f"get({quoted(inner_edges)}, {place})" for place in range(max_edges)],
        right_closed,
    )


def count_below(value: Column, ascending: Column, size: int) -> Column:
    """Count the elements of a long sorted array that are below ``value``, in log(size) steps."""
    steps = F.lit([1 << power for power in reversed(range(max(size, 1).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda passed, step: F.when(
            F.get(ascending, passed + step - 1) < value, passed + step
        ).otherwise(passed),
    )


def probability_band(score: str, bands: int = 10) -> Column:
    """Number the right-closed band of a probability among ``bands`` equal parts of 0 to 1."""
    return bin_index(score, [place / bands for place in range(1, bands)])
