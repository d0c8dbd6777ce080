"""Global models of indoor temperature: least squares and logistic regression.

Both models use five plain numeric features.  A null or NaN feature is
replaced by that feature's mean over the training rows; the means are part
of the stored model, so scoring imputes with the same values.  A stored
model is a small table ``(term, coefficient, mean, n_rows)``.

Training rows pair every reading with every stored weather revision of its
hour, which multiplies the data by the number of revisions.  The least
squares fit never materializes those pairs: the normal equations only need
sums of products, and for a pair (reading r, revision w) of hour h those
sums factor into per-hour sums of each side,

    sum_pairs a b' = (sum_r a)(sum_w b)',   sum_pairs a a' = W_h sum_r a a',

so readings and revisions are aggregated per hour separately (partial
aggregates, no shuffle of raw pairs) and only one small matrix for each day
reaches the driver, where the days are added up and solved by least squares
with minimum norm.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ["hour_of_day", "day_of_week", "real_outdoor_temp", "humidity",
            "estimated_outdoor_temp"]

# Features that come with the reading, and those that come with the weather row.
READING_FEATURES = ["hour_of_day", "day_of_week", "estimated_outdoor_temp"]
WEATHER_FEATURES = ["real_outdoor_temp", "humidity"]

MODEL_DDL = "term string, coefficient double, mean double, n_rows bigint"


def _valid(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _filled(name: str, mean: float) -> Column:
    c = F.col(name).cast("double")
    return F.when(_valid(c), c).otherwise(F.lit(float(mean)))


def _solve(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Least-squares solution of the normal equations, minimum norm if singular."""
    return np.linalg.pinv(xtx, rcond=1e-12) @ xty


def _model_table(spark: SparkSession, coef: np.ndarray, means: dict, n_rows: int) -> DataFrame:
    rows = [("intercept", float(coef[0]), None, int(n_rows))]
    rows += [(f, float(c), float(means[f]), int(n_rows)) for f, c in zip(FEATURES, coef[1:])]
    return spark.createDataFrame(rows, MODEL_DDL)


def fit_linear(training: DataFrame, label: str = "label") -> DataFrame:
    """Ordinary least squares with intercept on already joined rows."""
    spark = training.sparkSession
    rows = training.filter(_valid(F.col(label).cast("double")))
    m = rows.agg(F.count(F.lit(1)).alias("n"), *[
        F.avg(F.when(_valid(F.col(f).cast("double")), F.col(f).cast("double"))).alias(f)
        for f in FEATURES]).first()
    n = int(m["n"])
    means = {f: (m[f] if m[f] is not None else 0.0) for f in FEATURES}
    z = [F.lit(1.0)] + [_filled(f, means[f]) for f in FEATURES]
    y = F.col(label).cast("double")
    k = len(z)
    sums = [F.sum(z[i] * z[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [F.sum(z[i] * y).alias(f"xy_{i}") for i in range(k)]
    s = rows.agg(*sums).first()
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = s[f"xx_{i}_{j}"] or 0.0
    xty = np.array([s[f"xy_{i}"] or 0.0 for i in range(k)])
    return _model_table(spark, _solve(xtx, xty), means, n)


MOMENTS = ["one", *[c for f in FEATURES for c in (f, f"no_{f}")], "label"]


def _moment_terms(features: list[str]) -> dict[str, Column]:
    """Each feature as two numbers: its value, zero if missing, and whether it is missing."""
    terms = {}
    for f in features:
        c = F.col(f).cast("double")
        terms[f] = F.when(_valid(c), c).otherwise(F.lit(0.0))
        terms[f"no_{f}"] = F.when(_valid(c), F.lit(0.0)).otherwise(F.lit(1.0))
    return terms


def pair_moments(readings: DataFrame, weather: DataFrame) -> dict[date, np.ndarray]:
    """Sums of products over all (reading, revision of its hour) pairs of each UTC day.

    ``readings``: ``_hour``, the reading features and ``label``; ``weather``:
    ``_whour`` and the weather features.  Rows with a null or NaN label are
    dropped.  A day's matrix is indexed by ``MOMENTS``.  Missing values are
    counted beside the sums, so that the matrices of any days can be added up
    and fitted with the means of just those days.
    """
    a = {"one": F.lit(1.0), **_moment_terms(READING_FEATURES), "label": F.col("label").cast("double")}
    b = _moment_terms(WEATHER_FEATURES)

    def products(terms: dict[str, Column], side: str) -> list[Column]:
        names = list(terms)
        return [F.sum(terms[p] * terms[q]).alias(f"{side}_{p}_{q}") for i, p in enumerate(names) for q in names[i:]]

    r = readings.where(_valid(F.col("label").cast("double"))).groupBy("_hour").agg(*products(a, "r"))
    w = weather.groupBy(F.col("_whour").alias("_hour")).agg(*products({"one": F.lit(1.0), **b}, "w"))
    sums = {(p, q): F.sum(F.col("w_one_one") * F.col(f"r_{p}_{q}")) for i, p in enumerate(a) for q in list(a)[i:]}
    sums |= {(p, q): F.sum(F.col(f"r_one_{p}") * F.col(f"w_one_{q}")) for p in a for q in b}
    sums |= {(p, q): F.sum(F.col("r_one_one") * F.col(f"w_{p}_{q}")) for i, p in enumerate(b) for q in list(b)[i:]}
    days = r.join(w, "_hour").groupBy(F.to_date("_hour").alias("day")).agg(*[s.alias(f"m{k}") for k, s in enumerate(sums.values())])
    found = {}
    for row in days.collect():
        m = found[row["day"]] = np.zeros((len(MOMENTS), len(MOMENTS)))
        for k, (p, q) in enumerate(sums):
            i, j = MOMENTS.index(p), MOMENTS.index(q)
            m[i, j] = m[j, i] = row[f"m{k}"]
    return found


def solve_moments(m: np.ndarray) -> tuple[np.ndarray, dict[str, float]]:
    """Coefficients, intercept first, and feature means of the least squares fit to summed moments."""
    at, n = MOMENTS.index, m[0, 0]
    known = {f: n - m[0, at(f"no_{f}")] for f in FEATURES}
    means = {f: m[0, at(f)] / known[f] if known[f] else 0.0 for f in FEATURES}
    imputed = np.zeros((len(MOMENTS), len(FEATURES) + 1))
    imputed[0, 0] = 1.0
    for k, f in enumerate(FEATURES, 1):
        imputed[at(f), k], imputed[at(f"no_{f}"), k] = 1.0, means[f]
    return _solve(imputed.T @ m @ imputed, imputed.T @ m[:, at("label")]), means


def fit_linear_by_hour(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Least squares on every (reading, revision of its hour) pair, from per-hour sums.

    Takes the two sides as ``pair_moments`` does; every pair counts once.
    """
    total = sum(pair_moments(readings, weather).values(), np.zeros((len(MOMENTS), len(MOMENTS))))
    coef, means = solve_moments(total)
    return _model_table(readings.sparkSession, coef, means, round(total[0, 0]))


SAMPLE_ROWS = 50_000  # rows of the fit that only finds a starting point


def fit_logistic(training: DataFrame, label: str = "label", weight: str | None = None,
                 max_iter: int = 50, tol: float = 1e-10) -> DataFrame:
    """Binary logistic regression with intercept by maximum likelihood, on
    mean-imputed features and without regularization.

    ``weight`` names a column with the number of equal rows that a row stands
    for.  Each Newton step is one aggregate of sums over all rows.  The first
    steps run over a sample of about ``SAMPLE_ROWS`` rows, so few are left for
    the rest, which alone decide the result.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    rows = training.filter(F.col(label).isNotNull()).select(
        *[F.col(f).cast("double").alias(f) for f in FEATURES], F.col(label).cast("double").alias("_y"), w.alias("_w")).persist()
    try:
        m = rows.agg(F.count("*").alias("rows"), F.sum("_w").alias("n"), F.sum(F.col("_w") * F.col("_y")).alias("pos"), *[
            (F.sum(F.when(_valid(F.col(f)), F.col(f) * F.col("_w"))) / F.sum(F.when(_valid(F.col(f)), F.col("_w")))).alias(f)
            for f in FEATURES]).first()
        n, pos = round(m["n"] or 0), round(m["pos"] or 0)
        if pos in (0, n):
            raise ValueError(f"rise classifier needs both classes in the training rows (rows={n}, rising={pos})")
        means = {f: (m[f] if m[f] is not None else 0.0) for f in FEATURES}
        centred = rows.select(*[(_filled(f, means[f]) - F.lit(float(means[f]))).alias(f) for f in FEATURES], "_y", "_w")
        start = np.r_[np.log(pos / (n - pos)), np.zeros(len(FEATURES))]
        if m["rows"] > 4 * SAMPLE_ROWS:
            start = _newton(centred.sample(SAMPLE_ROWS / m["rows"], seed=0), start, 3, 1e-2)
        coef = _newton(centred, start, max_iter, tol)
    finally:
        rows.unpersist()
    coef[0] -= coef[1:] @ [means[f] for f in FEATURES]
    return _model_table(training.sparkSession, coef, means, n)


def _newton(rows: DataFrame, coef: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """Newton steps from ``coef`` until the log-likelihood can gain less than ``tol`` a row."""
    x = [F.lit(1.0), *[F.col(f) for f in FEATURES]]
    pairs = [(i, j) for i in range(len(x)) for j in range(i, len(x))]
    best, step = -np.inf, np.zeros(len(x))
    for _ in range(max_iter):
        z = sum((F.lit(float(c)) * v for c, v in zip(coef[1:], x[1:], strict=True)), F.lit(float(coef[0])))
        p = F.lit(1.0) / (F.exp(-F.col("_z")) + 1.0)
        at = rows.withColumn("_z", z).select(
            *FEATURES, "_w", (F.col("_w") * (F.col("_y") - p)).alias("_g"), (F.col("_w") * p * (F.lit(1.0) - p)).alias("_h"),
            (F.col("_w") * (F.col("_y") * F.col("_z") - F.greatest("_z", F.lit(0.0)) - F.log1p(F.exp(-F.abs("_z"))))).alias("_l"))
        sums = at.agg(F.sum("_w"), F.sum("_l"), *[F.sum(F.col("_g") * v) for v in x],
                      *[F.sum(F.col("_h") * x[i] * x[j]) for i, j in pairs]).first()
        if sums[0] is None:
            return coef
        if sums[1] < best - 1e-12 * abs(best):  # too far: go half of the way back
            step = step / 2
            coef = coef - step
            continue
        best = sums[1]
        gradient, hessian = np.array(sums[2:2 + len(x)]), np.zeros((len(x), len(x)))
        for (i, j), v in zip(pairs, sums[2 + len(x):], strict=True):
            hessian[i, j] = hessian[j, i] = v
        step = _solve(hessian, gradient)
        coef = coef + step
        if gradient @ step < tol * sums[0]:
            return coef
    return coef


def linear_score(model: DataFrame) -> Column:
    """The model's linear predictor as a column expression (imputing missing
    features with the stored means).  Only the six model rows are read."""
    terms = {r["term"]: (r["coefficient"], r["mean"]) for r in model.collect()}
    expr = F.lit(float(terms["intercept"][0]))
    for f in FEATURES:
        coef, mean = terms[f]
        expr = expr + F.lit(float(coef)) * _filled(f, mean)
    return expr


def coefficient_table(model: DataFrame) -> DataFrame:
    return model.select("term", "coefficient", "n_rows")


def save_model(model: DataFrame, path: str) -> None:
    """Save the model table, replacing the previous model at ``path``."""
    model.coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def score(features: DataFrame, reg_model: DataFrame, cls_model: DataFrame) -> DataFrame:
    """Add ``predicted_temp_c`` (linear model) and ``will_increase_6h``
    (logistic probability above 0.5, i.e. a positive linear score)."""
    return (features.withColumn("predicted_temp_c", linear_score(reg_model))
            .withColumn("will_increase_6h", linear_score(cls_model) > F.lit(0.0)))
