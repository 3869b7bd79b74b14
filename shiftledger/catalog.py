"""Registry of jobs that require only a SparkSession and a table directory, keyed by name."""

from shiftledger import models, streaming
from shiftledger.plans import (
    audits,
    changes,
    exports,
    feeds,
    identity,
    imports,
    payroll,
    upkeep,
    workforce,
)

PACKAGES = (
    imports,
    exports,
    feeds,
    changes,
    payroll,
    audits,
    workforce,
    identity,
    upkeep,
    streaming,
    models,
)

JOBS = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
