"""PageRank with a guaranteed relative error bound.

With uniform teleportation, including from dangling pages, PageRank is proportional to the solution
of `visits = 1 + M visits`, where M is the damped transition matrix. No iteration therefore needs a
global sum. The residual is the mass not yet propagated; its maximum absolute value bounds the
relative error of every page's visits.

Plain iteration gains one digit of accuracy every 14 steps. Restarted GMRES instead combines the
residuals of each cycle to minimize the remaining residual, using about a third of the shuffles.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.functions.literals import double
from placekin.operators.graph import join_adjacency
from placekin.operators.staging import stage
from placekin.operators.tall_matrix import gram_matrix

STEPS_PER_RUN = 12

# SQL for the final residual of a GMRES cycle, and for the decrease in the residual at each step.
LAST_RESIDUAL = f"r{STEPS_PER_RUN}"
RESIDUAL_DECREASES = [f"(r{step} - r{step + 1})" for step in range(STEPS_PER_RUN)]


def pagerank(
    pages: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return (page, centrality) for edges (page, neighbor, score). Assumes low out-degrees."""
    adjacency = _build_adjacency(pages, edges, damping)
    state = pages.selectExpr("page", "0D as visits", "1D as r0")
    error = np.inf
    while error > tolerance:
        for step in range(STEPS_PER_RUN):
            state = _propagate_residual(state, adjacency, step)
        state, error = _extrapolate_state(stage(state))
    total = state.selectExpr("sum(visits + r0)").scalar()
    return state.select("page", (F.expr("visits + r0") / total).alias("centrality"))


def _build_adjacency(pages: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return adjacency lists (page, reach) with damped edge weights and a null-weight self-loop."""
    self_loops = pages.selectExpr("page", "page as neighbor", "null as score")
    all_edges = edges.select(*self_loops.columns).union(self_loops)
    edges_by_page = all_edges.groupBy("page").agg(
        F.expr("collect_list(struct(neighbor, score)) as edges"),
        F.expr("sum(score) as total"),
    )
    edge_expr = f"struct(edge.neighbor as neighbor, {double(damping)} * edge.score / total as share)"
    return stage(
        edges_by_page.selectExpr(
            "page", f"transform(edges, edge -> {edge_expr}) as reach"
        )
    )


def _propagate_residual(state: DataFrame, adjacency: DataFrame, step: int) -> DataFrame:
    """Add the next residual column to a state that has the residuals r0 to r<step>."""
    state_cols = ["visits", *(f"r{i}" for i in range(step + 1))]
    passthrough_exprs = [
        f"sum({name}) filter (where share is null) as {name}" for name in state_cols
    ]
    return (
        join_adjacency(state, adjacency)
        .selectExpr(*state_cols, "inline(reach)")
        .groupBy(F.expr("neighbor as page"))
        .agg(
            *map(F.expr, passthrough_exprs),
            F.expr(f"coalesce(sum(share * r{step}), 0) as r{step + 1}"),
        )
    )


def _extrapolate_state(state: DataFrame) -> tuple[DataFrame, float]:
    """Return the restart state after a GMRES cycle, and its maximum absolute residual.

    Falls back to plain iteration, which always reduces the total residual, if extrapolation is worse.
    """
    candidates = [
        _extrapolated_state_sql(_fit_extrapolation_coefficients(state)),
        _extrapolated_state_sql(np.zeros(STEPS_PER_RUN)),
    ]
    norms = state.selectExpr(
        *(
            f"struct(sum(abs({residual})) total, max(abs({residual})) worst)"
            for _, residual in candidates
        )
    ).first()
    norm, (visits, residual) = min(
        zip(norms, candidates), key=lambda pair: pair[0].total or 0
    )
    return (
        state.selectExpr("page", f"{visits} as visits", f"{residual} as r0"),
        norm.worst or 0,
    )


def _fit_extrapolation_coefficients(state: DataFrame) -> np.ndarray:
    """Fit one extrapolation coefficient per step to minimize the sum of squared residuals."""
    columns = [*RESIDUAL_DECREASES, LAST_RESIDUAL]
    gram = gram_matrix(
        state.selectExpr(f"array({', '.join(columns)}) as vector"), len(columns)
    )
    scale = np.sqrt(np.diag(gram)[:-1]).clip(min=1e-150)
    scaled_gram = gram[:-1, :-1] / np.outer(scale, scale)
    return np.linalg.lstsq(scaled_gram, gram[:-1, -1] / scale)[0] / scale


def _extrapolated_state_sql(coefficients: np.ndarray) -> tuple[str, str]:
    """Return SQL for the visits and the residual after scaling each step by 1 + its coefficient."""
    visits_delta = " + ".join(
        f"{double(1 + coef)} * r{step}" for step, coef in enumerate(coefficients)
    )
    correction = " + ".join(
        f"{double(coef)} * {delta}"
        for coef, delta in zip(coefficients, RESIDUAL_DECREASES)
    )
    return f"visits + {visits_delta}", f"{LAST_RESIDUAL} - ({correction})"
