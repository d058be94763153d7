"""Numeric feature encoding and vector assembly."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.columns import (
    FLAG_COLUMNS,
    ID_COLUMNS,
    KEY_COLUMNS,
    LEVELS,
    NON_FEATURE_COLUMNS,
)
from tillwise.learning.embedding import VECTOR_SIZE
from tillwise.operators.catalogue import Catalogue
from tillwise.operators.layout import (
    BROADCAST_CATALOGUE_ROWS,
    broadcast_if_small,
    collect_if_small,
    break_codegen_method,
    with_position,
)
from tillwise.session import run_in_parallel
from tillwise.sources import files
from tillwise.sources.scratch import materialize

VECTOR_FEATURES = [f"vec_{index}" for index in range(VECTOR_SIZE)]

# MLlib trees don't accept nulls. This sentinel is below all real values, so one split isolates it.
MISSING_VALUE = -1e18

# Smoothing pseudo-count that shrinks each id's purchase rate toward the overall rate.
PRIOR_ROWS = 20

# Maximum number of product embeddings to broadcast (about 16 MB).
MAX_BROADCAST_VECTORS = 20_000


def get_numeric_features(df: DataFrame) -> list[str]:
    return sorted(set(df.columns) - {*ID_COLUMNS, *FLAG_COLUMNS, *NON_FEATURE_COLUMNS})


def vector_element_exprs() -> dict[str, str]:
    """Map each embedding feature (`vec_0`, `vec_1`, ...) to the SQL for its `vector` element."""
    return {name: f"vector[{index}]" for index, name in enumerate(VECTOR_FEATURES)}


def with_vector_columns(df: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add one column per dimension of the product embedding."""
    lookup = broadcast_if_small(
        vectors.select("product", "vector"), MAX_BROADCAST_VECTORS
    )
    vector_exprs = [
        f"{expr} AS {name}" for name, expr in vector_element_exprs().items()
    ]
    return df.join(lookup, "product", "left").selectExpr(*df.columns, *vector_exprs)


def with_feature_array(
    df: DataFrame, shoppers: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Add a `features` array for export to any ML library.

    The array holds ids, then flags, then the remaining features sorted by name. Ids are ordinal
    encoded by their position in their dimension table, so codes are consistent across splits.
    Nulls are preserved.
    """
    id_lookups = {
        "shopper": with_position(shoppers.select("shopper"), "shopper"),
        "product": catalogue.lookup("product", "position"),
        "category": catalogue.categories.lookup("category", "position"),
    }
    encoded = df
    for name, lookup in id_lookups.items():
        encoded = encoded.join(
            lookup.withColumnRenamed("position", f"{name}_code"), name, "left"
        )
    feature_cols = [F.col(f"{name}_code") for name in ID_COLUMNS]
    feature_cols += [F.col(name) == "Yes" for name in FLAG_COLUMNS]
    feature_cols += [F.col(name) for name in get_numeric_features(df)]
    features = F.array(*[col.cast("double") for col in feature_cols])
    return encoded.select(*df.columns, features.alias("features"))


@dataclass(frozen=True)
class FeatureCoding:
    """Encodes feature rows as numeric input for the purchase model.

    Ids are nominal, so they are target encoded with their smoothed purchase rate in the training
    data. This matches the order in which a tree would evaluate categorical splits. Unlike MLlib's
    categorical features, it needs no histogram bin per shopper, and unseen ids fall back to the
    overall rate. Each row of `rates` has one non-null id column and that id's `rate`.
    """

    features: Sequence[str]
    n_rows: int
    overall_rate: float
    rates: DataFrame
    vectors: DataFrame | None

    @classmethod
    def fit(
        cls, train_df: DataFrame, vectors: DataFrame | None = None
    ) -> "FeatureCoding":
        """Fit the encoding on training data. Product `vectors`, if given, are added as features."""
        id_stats = materialize(
            train_df.groupingSets([[name] for name in ID_COLUMNS], *ID_COLUMNS).agg(
                F.count("*").alias("n_rows"), F.sum("target").alias("positives")
            )
        )
        category_stats = id_stats.filter(F.col("category").isNotNull())
        n_rows, n_positives = category_stats.agg(
            F.sum("n_rows"), F.sum("positives")
        ).first()
        if not n_rows:
            raise ValueError("there are no training rows")
        overall_rate = n_positives / n_rows
        rate = (F.col("positives") + PRIOR_ROWS * overall_rate) / (
            F.col("n_rows") + PRIOR_ROWS
        )
        features = [*ID_COLUMNS, *FLAG_COLUMNS, *get_numeric_features(train_df)]
        if vectors is not None:
            features += VECTOR_FEATURES
        return cls(
            features, n_rows, overall_rate, id_stats.withColumn("rate", rate), vectors
        )

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = {
            "features": self.features,
            "n_rows": self.n_rows,
            "rate": self.overall_rate,
        }
        files.write_json_atomic(spark, files.join(path, "outline.json"), metadata)
        self.rates.write.parquet(files.join(path, "rates"))
        if self.vectors is not None:
            self.vectors.write.parquet(files.join(path, "vectors"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureCoding":
        metadata = files.read_json(spark, files.join(path, "outline.json"))
        rates = spark.read.parquet(files.join(path, "rates"))
        has_vectors = VECTOR_FEATURES[0] in metadata["features"]
        vectors = (
            spark.read.parquet(files.join(path, "vectors")) if has_vectors else None
        )
        return cls(
            metadata["features"], metadata["n_rows"], metadata["rate"], rates, vectors
        )

    def with_lookups(self, df: DataFrame, n_partitions: int | None = None) -> DataFrame:
        """Join the purchase rates and embeddings referenced by the `numbers` expressions."""
        return self._with_vectors(self.with_rates(df, n_partitions))

    def with_rates(self, df: DataFrame, n_partitions: int | None = None) -> DataFrame:
        """Join the target-encoded purchase rate for each id column.

        Input already partitioned by shopper is not shuffled, regardless of the number of shoppers.
        If `n_partitions` is set, rows are repartitioned by shopper and sorted deterministically.
        """
        for name, lookup in self._catalogue_lookups.items():
            df = df.join(lookup, name, "left")
        if n_partitions:
            shopper_rates = (
                self._rates_of("shopper")
                .repartition(n_partitions, "shopper")
                .hint("shuffle_hash")
            )
            df = df.repartition(n_partitions, "shopper").join(
                shopper_rates, "shopper", "left"
            )
            return df.sortWithinPartitions(*KEY_COLUMNS)
        return df.join(self._shopper_lookup, "shopper", "left")

    def numbers(self) -> dict[str, str]:
        """Map each feature to SQL that yields a non-null double from `with_lookups` output."""
        exprs = {
            name: f"coalesce({name}_rate, {self.overall_rate}D)" for name in ID_COLUMNS
        }
        exprs |= {
            name: f"double({name} = 'Yes')" for name in FLAG_COLUMNS
        } | vector_element_exprs()
        return {
            name: f"coalesce({exprs.get(name, name)}, {MISSING_VALUE}D)"
            for name in self.features
        }

    def assemble(
        self, df: DataFrame, *keep_cols: str, n_partitions: int | None = None
    ) -> DataFrame:
        """Return `keep_cols` and the assembled MLlib `features` vector."""
        return self.assemble_rated(self.with_rates(df, n_partitions), *keep_cols)

    def assemble_rated(self, encoded_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Like `assemble`, for a DataFrame already processed by `with_rates`."""
        scalar_exprs = [
            sql for name, sql in self.numbers().items() if name not in VECTOR_FEATURES
        ]
        feature_array = F.expr(f"array({', '.join(scalar_exprs)})")
        if self.vectors is not None:
            # Concatenating the whole embedding is far cheaper than appending each element.
            missing_vector = F.array_repeat(F.lit(MISSING_VALUE), VECTOR_SIZE)
            feature_array = F.concat(
                feature_array, F.coalesce("vector", missing_vector)
            )
        return self._with_vectors(encoded_df).select(
            *keep_cols, array_to_vector(feature_array).alias("features")
        )

    def listed(
        self, df: DataFrame, names: Sequence[str], *keep_cols: Column | str
    ) -> DataFrame:
        """Return `keep_cols` and a `numbers` array containing the named features.

        A single array column transfers to Python much faster than one column per feature.
        """
        join_fn = (
            self.with_rates
            if set(names).isdisjoint(VECTOR_FEATURES)
            else self.with_lookups
        )
        feature_array = F.expr(f"array({', '.join(map(self.numbers().get, names))})")
        feature_array = feature_array.cast("array<double>").alias("numbers")
        return break_codegen_method(join_fn(df)).select(*keep_cols, feature_array)

    def _with_vectors(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.vectors is None
            else df.join(self._vector_lookup, "product", "left")
        )

    def _rates_of(self, id_col: str) -> DataFrame:
        return self.rates.selectExpr(id_col, f"rate AS {id_col}_rate").dropna()

    @cached_property
    def _shopper_lookup(self) -> DataFrame:
        """Shopper rates, broadcast if small and otherwise shuffle hash joined to avoid a sort."""
        rates = self._rates_of("shopper")
        return rates.hint(
            "shuffle_hash" if collect_if_small(rates) is None else "broadcast"
        )

    @cached_property
    def _catalogue_lookups(self) -> dict[str, DataFrame]:
        def build_lookup(id_col: str) -> DataFrame:
            return broadcast_if_small(self._rates_of(id_col), BROADCAST_CATALOGUE_ROWS)

        return dict(
            zip(LEVELS, run_in_parallel(self.rates.sparkSession, build_lookup, LEVELS))
        )

    @cached_property
    def _vector_lookup(self) -> DataFrame:
        imputed_sql = ", ".join(
            f"coalesce({sql}, {MISSING_VALUE}D)"
            for sql in vector_element_exprs().values()
        )
        vectors = self.vectors.selectExpr("product", f"array({imputed_sql}) AS vector")
        return broadcast_if_small(vectors, MAX_BROADCAST_VECTORS)
