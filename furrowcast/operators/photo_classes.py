"""Classes and splits of photos, decided from their paths alone."""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    lower,
    map_from_arrays,
    size,
    substring_index,
    transform,
    try_element_at,
    when,
)

from furrowcast.columns import DEFAULT_SEED, SPLITS
from furrowcast.functions.names import file_suffix, normalize_name, prepared_path
from furrowcast.operators.ranking import (
    SHUFFLE_KEY,
    Ranking,
    earliest_rows,
    with_shuffle_key,
)
from furrowcast.sources.tables import collect_bounded

# The folder names that stand for each class, in order of preference.
CLASS_ALIASES = {
    "alfalfa": ("alfalfa", "alfafa", "lucerne"),
    "garbanzo": ("garbanzo", "garbanzo beans", "chickpea", "chickpeas"),
}
# The suffixes that count as images among raw photos, and among photos sorted for training.
RAW_SUFFIXES = (".jpg", ".jpeg", ".png", ".bmp", ".webp", ".tif", ".tiff")
SORTED_SUFFIXES = (".bmp", ".gif", ".jpeg", ".jpg", ".png")

MAX_CLASSES = 10_000
_MAX_FOLDERS_IN_MESSAGE = 50

Aliases = Mapping[str, Sequence[str]]


def _lookup(key: Column, values: Mapping[str, object]) -> Column:
    return try_element_at(map_from_arrays(lit([*values]), lit([*values.values()])), key)


def _top_folder() -> Column:
    return when(col("path").contains("/"), substring_index("path", "/", 1))


def _suffix() -> Column:
    return lower(file_suffix(col("path")))


def _top_folders(listing: DataFrame, aliases: Aliases) -> DataFrame:
    """Each top folder with its file counts, and the class and preference of its alias, if any."""
    classes, names = zip(
        *[(name, alias) for name, known in aliases.items() for alias in known]
    )
    preference = array_position(
        transform(lit([*names]), normalize_name), col("normalized")
    )
    is_image = _suffix().isin(*RAW_SUFFIXES)
    return (
        listing.groupBy(_top_folder().alias("folder"))
        .agg(count("*").alias("n_files"), count_if(is_image).alias("n_images"))
        .filter("folder IS NOT NULL")
        .withColumn("normalized", normalize_name(col("folder")))
        .withColumn("preference", preference.cast("int"))
        .withColumn("class_name", get(lit([*classes]), col("preference") - 1))
    )


def _select_class_folders(listing: DataFrame, aliases: Aliases) -> list[Row]:
    """One top folder per class: that with the most preferred alias, then the least name."""
    folders = _top_folders(listing, aliases)
    # A filter on the class would be pushed below the grouping and match the name of every file.
    firsts = earliest_rows(folders, ["class_name"], ["preference", "folder"]).collect()
    chosen = {row.class_name: row for row in firsts}
    if absent := [name for name in aliases if name not in chosen]:
        found = [
            row.folder
            for row in folders.orderBy("folder").take(_MAX_FOLDERS_IN_MESSAGE)
        ]
        raise FileNotFoundError(
            f"No folder holds the class(es) {absent}; the folders are {found}"
        )
    return [chosen[name] for name in aliases]


def resolve_classes(listing: DataFrame, aliases: Aliases = CLASS_ALIASES) -> DataFrame:
    """Every top folder with the class that its name stands for and whether it is `chosen`."""
    chosen = col("folder").isin(
        [row.folder for row in _select_class_folders(listing, aliases)]
    )
    return _top_folders(listing, aliases).select(
        "folder", "normalized", "class_name", chosen.alias("chosen"), "n_files"
    )


def class_images(listing: DataFrame, aliases: Aliases = CLASS_ALIASES) -> DataFrame:
    """The files with an image `suffix` at any depth in a chosen folder, with their `class_name`."""
    chosen = _select_class_folders(listing, aliases)
    if empty := [row.class_name for row in chosen if not row.n_images]:
        raise ValueError(f"There are no image files for the class(es) {empty}")
    classes = {row.folder: row.class_name for row in chosen}
    # Prefix tests reach the scan, which then skips the row groups of all other folders.
    inside = reduce(
        operator.or_, [col("path").startswith(f"{folder}/") for folder in classes]
    )
    return (
        listing.filter(inside)
        .withColumns(
            {"class_name": _lookup(_top_folder(), classes), "suffix": _suffix()}
        )
        .filter(col("suffix").isin(*RAW_SUFFIXES))
    )


@dataclass(frozen=True)
class SplitFractions:
    """The shares of each class that train, validate and test."""

    train: float = 0.70
    val: float = 0.15
    test: float = 0.15

    def __post_init__(self) -> None:
        shares = (self.train, self.val, self.test)
        if min(shares) < 0 or not math.isclose(sum(shares), 1, rel_tol=0, abs_tol=1e-6):
            raise ValueError(
                f"The split fractions must be shares that sum to 1, got {shares}"
            )


def _shuffle_within_classes(images: DataFrame, seed: int) -> Ranking:
    return Ranking.shuffled(with_shuffle_key(images, ["path"], seed), ["class_name"])


def cap_per_class(images: DataFrame, cap: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mark a random `cap` images of each class as `kept`. A larger cap keeps a superset."""
    parts = _shuffle_within_classes(images, seed).with_part(lambda _: [cap])
    return parts.selectExpr("path", "class_name", "part = 0 AS kept")


class StratifiedSplit:
    """Each class's images, shuffled, cut to at most `cap` and split by `fractions`.

    Train and validation sizes are rounded down, and the test split takes the rest.
    """

    def __init__(
        self,
        images: DataFrame,
        fractions: SplitFractions = SplitFractions(),
        seed: int = DEFAULT_SEED,
        cap: int | None = None,
    ):
        self._ranking = _shuffle_within_classes(images, seed)
        self._fractions = fractions
        self._cap = cap

    def images(self) -> DataFrame:
        """The kept images with their `split`. This shuffles nothing, so rows may carry bytes."""
        parts = self._ranking.with_part(self._ends, "split").drop(SHUFFLE_KEY)
        named = parts.withColumn("split", get(lit(SPLITS), col("split")))
        return named.filter("split IS NOT NULL")

    def places(self) -> DataFrame:
        """Each kept image's `split`, its `number` from 0 there, and its `output_path`."""
        sizes = self._ranking.group_sizes
        starts = {name: [0, *self._ends(listed)] for (name,), listed in sizes.items()}
        class_name = col("class_name")
        position = col("position")
        passed = F.filter(_lookup(class_name, starts), lambda start: start <= position)
        split = get(lit(SPLITS), size(passed) - 1)
        number = position - array_max(passed)
        return (
            self._ranking.with_position()
            .select("path", class_name, split.alias("split"), number.alias("number"))
            .filter("split IS NOT NULL")
            .withColumn(
                "output_path", prepared_path(col("split"), class_name, col("number"))
            )
        )

    def _ends(self, listed: int) -> list[int]:
        kept = listed if self._cap is None else min(listed, self._cap)
        n_train = math.floor(kept * self._fractions.train)
        return [
            n_train,
            min(n_train + math.floor(kept * self._fractions.val), kept),
            kept,
        ]


def _files_in_class_folders(listing: DataFrame, splits: Sequence[str]) -> DataFrame:
    """The files at any depth under '<split>/<class_name>/', with those two names."""
    names = F.split("path", "/", 3)
    below = listing.filter(col("path").rlike(f"(?s)^({'|'.join(splits)})/[^/]+/."))
    return below.withColumns({"split": get(names, 0), "class_name": get(names, 1)})


def _has_sorted_suffix() -> Column:
    return concat(lit("."), lower(substring_index("path", ".", -1))).isin(
        *SORTED_SUFFIXES
    )


def sorted_images(listing: DataFrame) -> DataFrame:
    """The image files of a tree of split and class folders, with their `split` and `class_name`."""
    return _files_in_class_folders(listing, SPLITS).filter(_has_sorted_suffix())


def train_classes(listing: DataFrame) -> dict[str, int]:
    """The folders under 'train/' with their image counts, in label order: by code point."""
    counts = _files_in_class_folders(listing, ["train"]).groupBy("class_name")
    found = collect_bounded(
        counts.agg(count_if(_has_sorted_suffix())), MAX_CLASSES, "classes"
    )
    if not found:
        raise FileNotFoundError(
            "There is no 'train' folder with class folders among the photos"
        )
    return dict(sorted(found))


def class_label(class_names: Sequence[str]) -> Column:
    """The place, from 0, of a row's `class_name` among `class_names`; null if it is not there."""
    return _lookup(
        col("class_name"), {name: label for label, name in enumerate(class_names)}
    )
