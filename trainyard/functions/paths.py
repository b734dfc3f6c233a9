"""Column expressions for paths. A trailing slash marks a directory; names are compared exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_size,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    greatest,
    least,
    length,
    lit,
    octet_length,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)


def is_directory(path: str) -> Column:
    return col(path).endswith("/")


def is_blank(path: str) -> Column:
    """Check whether a path is null, empty, or only spaces and control characters."""
    return ~coalesce(col(path).rlike(r"[^\x00-\x20]"), lit(False))


def slash_count(path: str) -> Column:
    return octet_length(path) - octet_length(replace(path, lit("/")))


def base_name(path: str) -> Column:
    return substring_index(path, "/", -1)


def folder_of(path: str) -> Column:
    """Return the path through its last slash: a file's parent, or a directory itself."""
    return F.left(path, length(path) - length(base_name(path)))


def ancestor_folders(path: str) -> Column:
    """Return every prefix of the path that ends in a slash, outermost first."""
    segments = split(path, "/")
    return transform(
        F.slice(segments, 1, size(segments) - 1),
        lambda _, index: concat(
            call_function("substring_index", col(path), lit("/"), index + 1), lit("/")
        ),
    )


def depth(rel_path: str) -> Column:
    """Return an entry's depth below the root. Direct children have depth 1."""
    return slash_count(rel_path) + when(is_directory(rel_path), 0).otherwise(1)


def strip_trailing_slashes(path: str) -> Column:
    return expr(f"trim(TRAILING '/' FROM `{path}`)")


def relative_to(path: str, root: str) -> Column:
    """Return ``path`` relative to ``root``, its base name if equal to it, or null if outside it."""
    base = strip_trailing_slashes(root)
    is_under_root = col(path).startswith(concat(base, lit("/")))
    return when(is_under_root, substr(path, length(base) + 2)).when(
        col(path) == base, base_name(path)
    )


def join_path(root: str, rel_path: str) -> Column:
    """Join ``root`` and ``rel_path`` with a single slash. Returns null for a blank root."""
    return when(
        ~is_blank(root), concat(strip_trailing_slashes(root), lit("/"), rel_path)
    )


def path_components(path: str) -> Column:
    """Split the path into an array of components, resolving ``.``, ``..`` and repeated slashes."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment.isin("", "."), acc)
            .when(segment == "..", F.slice(acc, 1, greatest(size(acc) - 1, lit(0))))
            .otherwise(array_append(acc, segment))
        )

    return aggregate(split(path, "/"), array().cast("array<string>"), resolve_segment)


def paths_overlap(left: str, right: str) -> Column:
    """Check whether one ``path_components`` array equals or is a prefix of the other."""
    min_length = least(array_size(left), array_size(right))
    return F.slice(left, 1, min_length) == F.slice(right, 1, min_length)
