"""Text builders for the DuckDB reference SQL that states what each stage returns.

DuckDB divides decimals as doubles, so the reference SQL rounds in integers:
values are carried as whole units (cents, tenths, millionths) and divided with
``round_div``, which rounds half away from zero.
"""

from __future__ import annotations


def round_div(n: str, d: str) -> str:
    """Integer ``n / d`` rounded half away from zero, as SQL text."""
    n_, d_ = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    return f"(sign({n_}) * sign({d_}) * ((2 * abs({n_}) + abs({d_})) // (2 * abs({d_}))))"


def cents(x: str) -> str:
    """A two-place decimal as whole hundredths."""
    return f"CAST(({x}) * 100 AS HUGEINT)"


def with_ctes(ctes: list[str], select: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + select.strip()


def as_double(units: str, scale: int) -> str:
    """Whole units of ``10**-scale`` as the nearest double."""
    return f"(CAST(({units}) AS DOUBLE) / 1e{scale})"
