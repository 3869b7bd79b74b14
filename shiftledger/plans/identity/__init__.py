"""Employee key validation and identity resolution."""

from shiftledger.plans.identity.duplicates import (
    duplicate_employee_candidates,
    identity_clusters,
    reimport_duplicate_chains,
)
from shiftledger.plans.identity.keys import (
    convert_employee_ids,
    employee_key_audit,
    export_reimport_drift,
    id_truncation_collisions,
)

__all__ = [
    "convert_employee_ids",
    "duplicate_employee_candidates",
    "employee_key_audit",
    "export_reimport_drift",
    "id_truncation_collisions",
    "identity_clusters",
    "reimport_duplicate_chains",
]
