"""What drives rents: a regression of the rent per square metre on size and amenities within postcodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("area", "balcony", "kitchen_availability", "cellar", "pets_allowed", "elevator", "garden", "handicap_accessible")


def rent_drivers(rentals: DataFrame) -> DataFrame:
    """``feature, effect, std_error, n_offers, n_postcodes`` for size and seven amenities.

    Least squares of the log rent per square metre with a constant for every
    postcode; ``area`` counts as its logarithm.  Taking each postcode's means off
    all columns leaves the effects as they are, so the constants are never
    estimated, and the products of nine columns are all that reaches the driver.
    Effects are null if the offers don't determine them all.
    """
    columns = ["rent", *FEATURES]
    first = rentals.groupBy("site", "offer_id").agg(F.min_by(F.struct("postcode", "preis_qm_kalt", *FEATURES), "id").alias("o")).select("o.*")
    finite = " and ".join(f"{c} > 0 and {c} < double('infinity')" for c in ("preis_qm_kalt", "area"))
    offers = first.where(finite).select("postcode", F.ln("preis_qm_kalt").alias("rent"), F.ln("area").alias("area"),
                                        *[F.col(c).cast("double").alias(c) for c in FEATURES[1:]])
    means = offers.groupBy("postcode").agg(*[F.avg(c).alias(f"mean_{c}") for c in columns])
    within = offers.join(means, "postcode").select(*[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in columns], *[F.col(c).alias(f"raw_{c}") for c in columns])
    pairs = [(i, j) for i in range(9) for j in range(i, 9)]
    sums = within.agg(F.count("*"), *[F.sum(F.col(columns[i]) * F.col(columns[j])) for i, j in pairs],
                      *[F.sum(F.col(f"raw_{c}") * F.col(f"raw_{c}")) for c in columns]).first()
    postcodes = means.count()
    products = np.zeros((9, 9))
    for (i, j), s in zip(pairs, sums[1:46], strict=True):
        products[i, j] = products[j, i] = s or 0.0
    effects, errors = _solve(products, np.array([s or 0.0 for s in sums[46:]]), sums[0] - postcodes - len(FEATURES))
    rows = [(f, e, s, sums[0], postcodes) for f, e, s in zip(FEATURES, effects, errors, strict=True)]
    return rentals.sparkSession.createDataFrame(rows, "feature string, effect double, std_error double, n_offers long, n_postcodes long")


def _solve(products: np.ndarray, size: np.ndarray, freedom: int) -> tuple[list, list]:
    """Effects and standard errors from the products of the centred columns; ``size``: squares before centring."""
    none = [None] * len(FEATURES)
    spread = np.diag(products)[1:]
    if not (spread > 1e-20 * size[1:]).all():  # a column that is constant in every postcode, but for rounding
        return none, none
    scale = np.sqrt(spread)
    alike = products[1:, 1:] / np.outer(scale, scale)
    if np.linalg.eigvalsh(alike)[0] < 1e-11:
        return none, none
    inverse = np.linalg.inv(alike) / np.outer(scale, scale)
    effects = inverse @ products[1:, 0]
    if freedom <= 0:
        return effects.tolist(), none
    rest = max(products[0, 0] - effects @ products[1:, 0], 0.0)
    return effects.tolist(), np.sqrt(np.diag(inverse) * rest / freedom).tolist()
