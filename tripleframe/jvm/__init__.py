"""JVM partition functions for the few operations that PySpark has no expression for.

They connect a DataFrame of paths to Hadoop file systems on the executors and are independent of
RDF. The Java sources live next to this module. They are compiled on first use by Janino, the
compiler bundled with Spark, and distributed with ``ADD JAR``. This requires no build step, JDK or
cluster installation, but the sources cannot use lambdas or generics.
"""

import uuid
import zipfile
from functools import cache
from importlib.resources import files
from pathlib import Path
from threading import Lock

from py4j.java_gateway import JavaObject
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

_jar_lock = Lock()
_sessions_with_jar: set[str] = set()


def new_instance(spark: SparkSession, class_name: str) -> JavaObject:
    """Instantiate a bundled Java class and make it available to the session's tasks."""
    session = spark._jsparkSession
    with _jar_lock:
        if session.sessionUUID() not in _sessions_with_jar:
            _distribute_jar(spark, _build_jar(spark.sparkContext).as_uri())
            _sessions_with_jar.add(session.sessionUUID())
    return (
        session.sharedState()
        .jarClassLoader()
        .loadClass(f"tripleframe.{class_name}")
        .newInstance()
    )


def map_partitions(df: DataFrame, function: JavaObject, schema: str) -> DataFrame:
    """Apply a Java ``function`` to each partition. Its output rows must match ``schema``."""
    spark = df.sparkSession
    sql = spark._jvm.org.apache.spark.sql
    encoder = sql.Encoders.row(sql.types.StructType.fromDDL(schema))
    return DataFrame(df._jdf.mapPartitions(function, encoder), spark)


def batches(df: DataFrame, size: int) -> DataFrame:
    """Group consecutive rows of strings into ``batch`` arrays of about ``size`` bytes each."""
    # Cast to binary so that the strings pass through without being decoded or altered.
    binary_df = df.select(*(df[name].cast("binary") for name in df.columns))
    function = new_instance(df.sparkSession, "Batches").of(size)
    batched = map_partitions(
        binary_df, function, f"batch array<{binary_df.schema.simpleString()}>"
    )
    return batched.select(batched.batch.cast(ArrayType(df.schema.toNullable())))


def _distribute_jar(spark: SparkSession, jar_uri: str) -> None:
    if not spark._jsc.isLocal():
        spark.sql(f'ADD JAR "{jar_uri}"')
        return
    # A local session may be unable to reach its own file server, so the executor reads the jar in
    # place. Running one non-SQL task loads it for all sessions, whichever jars they have added.
    spark._jsparkSession.sharedState().jarClassLoader().addURL(
        spark._jvm.java.net.URL(jar_uri)
    )
    spark._jsc.addJar(jar_uri.replace("file:", "local:", 1))
    spark._jsc.parallelize([0], 1).count()


@cache
def _build_jar(context: SparkContext) -> Path:
    """Compile the Java sources into a jar in the application's ``SparkFiles`` root directory."""
    jvm = context._jvm
    resources = jvm.org.codehaus.commons.compiler.util.resource
    paths = [path for path in files(__name__).iterdir() if path.name.endswith(".java")]
    sources = context._gateway.new_array(resources.Resource, len(paths))
    for index, path in enumerate(paths):
        sources[index] = resources.StringResource(
            path.name, path.read_text(encoding="utf-8")
        )
    classes = jvm.java.util.HashMap()
    compiler = jvm.org.codehaus.janino.Compiler()
    compiler.setIClassLoader(jvm.org.codehaus.janino.ClassLoaderIClassLoader())
    compiler.setClassFileCreator(resources.MapResourceCreator(classes))
    compiler.compile(sources)

    jar_path = Path(
        SparkFiles.getRootDirectory(), f"tripleframe-{uuid.uuid4().hex}.jar"
    )
    with zipfile.ZipFile(jar_path, "x") as archive:
        for name, bytecode in classes.items():
            archive.writestr(name, bytecode)
    return jar_path
