"""Maintenance jobs that repair, merge, split, mask and erase stored data."""

from shiftledger.plans.upkeep.erasure import erase_former_employees
from shiftledger.plans.upkeep.masking import masked_test_copy
from shiftledger.plans.upkeep.merging import merge_duplicate_employees
from shiftledger.plans.upkeep.repair import replay_repaired_rejects
from shiftledger.plans.upkeep.splitting import split_collided_employees

__all__ = [
    "erase_former_employees",
    "masked_test_copy",
    "merge_duplicate_employees",
    "replay_repaired_rejects",
    "split_collided_employees",
]
