"""Error metrics and p-values as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_P_VALUE = 1e-300


def mae(error: Column) -> Column:
    return F.avg(F.abs(error))


def rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def r_squared(error: Column, actual: Column) -> Column:
    """Return the coefficient of determination, or null if ``actual`` is constant."""
    return F.when(
        F.min(actual) < F.max(actual),
        1 - F.try_divide(F.avg(error * error), F.var_pop(actual)),
    )


def divergence_term(reference: Column, current: Column) -> Column:
    """Return the contribution of one pair of proportions to a symmetric Kullback-Leibler divergence or PSI."""
    return (current - reference) * F.log(current / reference)


def sign_test_p_value(wins: Column, losses: Column) -> Column:
    """Return the exact two-sided sign test p-value (binomial with p = 0.5).

    The tail sum is computed relative to its largest term. Terms decay at least as fast as a Gaussian,
    so those more than ``5 * sqrt(trials)`` steps from the largest are negligible in double precision.
    """
    trials = (wins + losses).cast("double")
    min_count = F.least(wins, losses).cast("double")
    max_offset = F.least(min_count, 5 * F.sqrt(trials) + 10).cast("bigint")
    tail_sum = F.aggregate(
        F.sequence(max_offset, F.lit(0), F.lit(-1)),
        F.lit(0.0),
        lambda acc, offset: 1
        + acc * (min_count - offset) / (trials - min_count + offset + 1),
    )
    p_value = F.least(
        F.exp(_fair_binomial_log_pmf(min_count, trials) + F.log(2 * tail_sum)),
        F.lit(1.0),
    )
    is_balanced = F.abs(wins - losses) <= 1
    return F.when(is_balanced, 1.0).when(p_value < MIN_P_VALUE, 0.0).otherwise(p_value)


def _fair_binomial_log_pmf(successes: Column, trials: Column) -> Column:
    """Return the binomial log PMF for p = 0.5, using the saddle-point form of Loader (2000).

    Subtracting log factorials would cause catastrophic cancellation at billions of trials.
    """
    failures = trials - successes
    imbalance = F.try_divide(successes - failures, trials)
    deviance = successes * F.log1p(imbalance) + failures * F.log1p(-imbalance)
    correction = (
        _stirling_error(trials) - _stirling_error(successes) - _stirling_error(failures)
    )
    log_pmf = (
        correction
        - deviance
        + 0.5 * F.log(F.try_divide(trials, 2 * math.pi * successes * failures))
    )
    return F.when(successes == 0, -math.log(2) * trials).otherwise(log_pmf)


def _stirling_error(n: Column) -> Column:
    """Return log(n!) minus its Stirling approximation."""
    exact = (
        F.log(F.factorial(n.try_cast("int")))
        - (n + 0.5) * F.log(n)
        + n
        - 0.5 * math.log(2 * math.pi)
    )
    series = (
        F.pow(n, -1) / 12
        - F.pow(n, -3) / 360
        + F.pow(n, -5) / 1260
        - F.pow(n, -7) / 1680
    )
    return F.when(n <= 20, exact).otherwise(series)


def ks_p_value(distance: Column, rows_a: Column, rows_b: Column) -> Column:
    """Return the asymptotic two-sided p-value for a two-sample Kolmogorov-Smirnov statistic."""
    scaled_distance = distance * F.sqrt(
        rows_a.cast("double") * rows_b / (rows_a + rows_b)
    )
    series = F.aggregate(
        F.sequence(F.lit(40), F.lit(1)),
        F.lit(0.0),
        lambda acc, k: F.exp(-2 * F.pow(k * scaled_distance, 2)) - acc,
    )
    return F.when(scaled_distance < 0.2, 1.0).otherwise(F.least(2 * series, F.lit(1.0)))
