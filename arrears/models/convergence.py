"""Convergence warnings for models that reach their iteration limit."""

import warnings

MAX_ITERATIONS = 200


class ConvergenceWarning(UserWarning):
    """Training reached the iteration limit before converging. The model is still usable."""


def warn_if_not_converged(model_name: str, iterations: int, limit: int) -> None:
    if iterations >= limit:
        warnings.warn(
            f"The {model_name} did not converge in {limit} iterations.",
            ConvergenceWarning,
            stacklevel=3,
        )
