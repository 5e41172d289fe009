"""Site-specific settings. Set these like any Spark setting, with ``--conf`` or ``spark.conf.set``."""

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.dictdock."

# Maps each setting to its default and description. Patterns are Java regexes that must match the whole name.
SETTINGS = {
    "zipPattern": (
        r"(?i)NSI([0-9]{4})([0-9]{1,3})\.zip",
        "valid package names; captures period (MMYY) and update",
    ),
    "xmlPattern": (
        r"(?i)([a-z0-9]{4})([0-9]{4})\.xml",
        "valid XML file names; captures table and period",
    ),
    "dbfPattern": (
        r"(?i)([a-z0-9]{3,6})([0-9]{4})\.dbf",
        "valid DBF file names; captures table and period",
    ),
    "codePage": (
        "",
        "a single-byte code page for all DBF files, whatever their headers say",
    ),
    "schemaBytes": (
        str(64 << 20),
        "the most bytes of schemas or descriptors that one job plans with",
    ),
    "batchBytes": (
        "",
        "the bytes of input that a stream admits per micro-batch; if unset, 256 MiB per core",
    ),
}


def setting(name: str) -> str:
    """Return the active session's value for one of ``SETTINGS``, or its default if unset."""
    return SparkSession.active().conf.get(CONF_PREFIX + name, SETTINGS[name][0])
