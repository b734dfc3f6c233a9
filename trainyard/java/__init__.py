"""Two small Java functions for work the JVM handles well: image decoding and storage listing.

They are compiled on first use by Janino, the compiler bundled with Spark, so there is no build
step. They avoid generics because of Janino's limited support for them.
"""

from __future__ import annotations

import io
import threading
import zipfile
from importlib import resources
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trainyard.scratch import create_scratch_folder

_constructors: dict[tuple[str, str], Any] = {}
_registered_udfs: set[tuple[str, str]] = set()
_lock = threading.Lock()


def call_function(
    spark: SparkSession, class_name: str, return_type: StructType, column: Column
) -> Column:
    """Apply a Java class that implements ``UDF1`` to a column."""
    udf_name = f"trainyard_{class_name.lower()}"
    function = _new_instance(spark, class_name)
    with _lock:
        if (spark._jsparkSession.sessionUUID(), udf_name) not in _registered_udfs:
            spark._jsparkSession.udf().register(
                udf_name, function, _to_java_type(spark, return_type)
            )
            _registered_udfs.add((spark._jsparkSession.sessionUUID(), udf_name))
    return F.call_function(udf_name, column)


def flat_map(
    df: DataFrame, class_name: str, output_schema: StructType, *args: Any
) -> DataFrame:
    """Apply a Java class that implements ``FlatMapFunction``, constructed from ``args``."""
    spark = df.sparkSession
    encoder = spark._jvm.org.apache.spark.sql.Encoders.row(
        _to_java_type(spark, output_schema)
    )
    function = _new_instance(spark, class_name, *args)
    return DataFrame(df._jdf.flatMap(function, encoder), spark)


def _to_java_type(spark: SparkSession, schema: StructType) -> Any:
    return spark._jsparkSession.parseDataType(schema.json())


def _new_instance(spark: SparkSession, class_name: str, *args: Any) -> Any:
    """Instantiate a Java class, distributing its JAR to the executors once per application."""
    cache_key = spark.sparkContext.applicationId, class_name
    with _lock:
        if cache_key not in _constructors:
            folder = create_scratch_folder(spark, class_name)
            jar = folder / f"{folder.name}.jar"
            jar.write_bytes(_compile_class(spark, class_name))
            escaped_uri = spark._jvm.org.apache.hadoop.fs.Path(jar.uri).toUri()
            spark._jsc.addJar(escaped_uri.toString())
            loader = spark._jsparkSession.sharedState().jarClassLoader()
            loader.addURL(escaped_uri.toURL())
            (_constructors[cache_key],) = loader.loadClass(
                f"trainyard.{class_name}"
            ).getConstructors()
    return _constructors[cache_key].newInstance(
        spark._jvm.java.util.ArrayList(list(args)).toArray()
    )


def _compile_class(spark: SparkSession, class_name: str) -> bytes:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook((resources.files(__package__) / f"{class_name}.java").read_text())
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        for name, bytecode in compiler.getBytecodes().items():
            jar.writestr(name.replace(".", "/") + ".class", bytes(bytecode))
    return buffer.getvalue()
