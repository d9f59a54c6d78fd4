"""Dictionary encoding of hashes as short labels. Dictionaries are stored as tables and applied with joins."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from farelake.functions.numeric import to_indicator
from farelake.functions.trips import MISSING_VALUE
from farelake.operators.lookups import Lookup
from farelake.operators.ordering import with_position


@dataclass(frozen=True)
class EncodingDomain:
    """A group of columns that share one dictionary and label prefix."""

    name: str
    prefix: str
    columns: tuple[str, ...]


# Dictionary names, label prefixes, and sentinel codes for unknown values and missing customers.
CITIES = EncodingDomain(
    "cidades",
    "Cidade",
    ("origin", "destination", "return_origin", "return_destination"),
)
CARRIERS = EncodingDomain("empresas", "Empresa", ("carrier", "return_carrier"))
DOMAINS = (CITIES, CARRIERS)
CUSTOMER_PREFIX = "Cliente"
UNKNOWN_CODE = "NA"
NO_CUSTOMER_CODE = -1


def find_first_occurrences(
    df: DataFrame, order: str, domains: Sequence[EncodingDomain] = DOMAINS
) -> DataFrame:
    """Return each domain's distinct values, with the first column they occur in and their first row in that column."""
    value_structs = [
        struct(
            lit(domain.name).alias("domain"),
            col(name).alias("value"),
            lit(index).alias("column"),
        )
        for domain in domains
        for index, name in enumerate(domain.columns)
    ]
    max_columns = max(len(domain.columns) for domain in domains)
    first_rows = [
        F.min(when(col("column") == index, col(order))) for index in range(max_columns)
    ]
    first_column = coalesce(
        *[when(row.isNotNull(), index) for index, row in enumerate(first_rows)]
    )
    return (
        df.select("*", inline(array(*value_structs)))
        .filter(col("value") != MISSING_VALUE)
        .groupBy("domain", "value")
        .agg(
            first_column.alias("first_column"), coalesce(*first_rows).alias("first_row")
        )
    )


def _assign_codes(occurrences_df: DataFrame) -> DataFrame:
    numbered_df = with_position(
        occurrences_df, ["first_column", "first_row", "value"], group=["domain"]
    )
    return numbered_df.select("domain", "value", col("position").alias("code"))


def fit_dictionaries(
    df: DataFrame,
    order: str | None = "source_row",
    domains: Sequence[EncodingDomain] = DOMAINS,
) -> DataFrame:
    """Build ``(domain, value, code)`` entries, numbered from 0 in first-seen order, column by column.

    DataFrames have no inherent row order, so without an ``order`` column each column's values are sorted instead.
    """
    return _assign_codes(find_first_occurrences(df, order or "value", domains))


def extend_dictionaries(
    entries_df: DataFrame,
    df: DataFrame,
    order: str,
    domains: Sequence[EncodingDomain] = DOMAINS,
) -> DataFrame:
    """Append the unseen values in ``df`` to the entries, flagged ``is_new``. Existing codes are unchanged."""
    unseen_df = find_first_occurrences(df, order, domains).join(
        entries_df, ["domain", "value"], "left_anti"
    )
    sizes_df = entries_df.groupBy("domain").agg((F.max("code") + 1).alias("size"))
    new_df = (
        _assign_codes(unseen_df)
        .join(broadcast(sizes_df), "domain", "left")
        .select(
            "domain", "value", (col("code") + coalesce("size", lit(0))).alias("code")
        )
    )
    existing_df = entries_df.select(
        "domain", "value", "code", lit(False).alias("is_new")
    )
    return existing_df.unionByName(new_df.withColumn("is_new", lit(True)))


class DictionaryEncoder:
    """Applies fitted dictionaries to any number of DataFrames or micro-batches."""

    def __init__(
        self, entries_df: DataFrame, domains: Sequence[EncodingDomain] = DOMAINS
    ):
        lookup = Lookup.of(
            entries_df.select("domain", "value", "code"), ["domain", "value"]
        )
        self.dictionaries = {
            domain: lookup.slice("domain", domain.name) for domain in domains
        }

    def label(self, df: DataFrame, row_id: str) -> DataFrame:
        """Encode the domain columns present in ``df`` as ``<prefix>_<code>``.

        Missing values stay missing, and values not in the dictionary get ``UNKNOWN_CODE``.
        """
        joined_df, labels = df, {}
        for domain, dictionary in self.dictionaries.items():
            for name in (column for column in domain.columns if column in df.columns):
                code_col = f"_{name}_code"
                joined_df = dictionary.attach(
                    joined_df, row_id, {"value": name, "code": code_col}, like=df
                )
                encoded = _format_label(domain.prefix, col(code_col))
                labels[name] = (
                    when(col(name) != MISSING_VALUE, encoded)
                    .otherwise(MISSING_VALUE)
                    .alias(name)
                )
        return joined_df.select(*[labels.get(name, name) for name in df.columns])

    def unknown_count(self) -> Column:
        """Return an expression counting the values in an encoded row that were not in the dictionaries."""
        labels = [col(name) for domain in self.dictionaries for name in domain.columns]
        return sum(label.endswith(f"_{UNKNOWN_CODE}").cast("int") for label in labels)


def _format_label(prefix: str, code: Column) -> Column:
    return concat(lit(f"{prefix}_"), coalesce(code.cast("string"), lit(UNKNOWN_CODE)))


def build_customer_codes(
    records_df: DataFrame, column: str = "fk_contact"
) -> DataFrame:
    """Return each distinct customer hash with its ``code`` (its position in sort order) and ``label``."""
    hashes_df = (
        records_df.select(column).distinct().withColumn("missing", isnull(column))
    )
    code = when(col("missing"), NO_CUSTOMER_CODE).otherwise(col("position"))
    return with_position(hashes_df, [column], group=["missing"]).select(
        code.alias("code"), column, _format_label(CUSTOMER_PREFIX, code).alias("label")
    )


class CustomerEncoder:
    """Applies the output of ``build_customer_codes``, which grows with the data and soon gets too big to broadcast."""

    def __init__(self, codes_df: DataFrame, column: str = "fk_contact"):
        self.column = column
        self.lookup = Lookup.of(codes_df.select(column, "code"), [column])

    def label(
        self, df: DataFrame, row_id: str, like: DataFrame | None = None
    ) -> DataFrame:
        """Set ``customer`` to the label of the raw hash and drop the hash. See ``Lookup.attach`` for ``like``."""
        code = when(isnull(self.column), NO_CUSTOMER_CODE).otherwise(col("code"))
        return (
            self.lookup.attach(df, row_id, like=like)
            .withColumn("customer", _format_label(CUSTOMER_PREFIX, code))
            .select(*[name for name in df.columns if name != self.column])
        )


def one_hot_encode(df: DataFrame, column: str, levels: Iterable) -> DataFrame:
    """Replace a column with a 0/1 indicator ``<column>_<level>`` per level, without dropping a reference level."""
    indicators = {
        f"{column}_{level}": to_indicator(col(column) == level, "int")
        for level in levels
    }
    return df.withColumns(indicators).drop(column)
