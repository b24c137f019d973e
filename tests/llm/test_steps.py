"""Tests that materializing a step releases the driver's freed native memory to the OS."""

import mmap
import sys

from tabflow.llm import steps
from tests.support import assert_rows

BLOCK_BYTES = 2**16


def count_resident_addresses(pid, addresses):
    """Count how many of the given addresses in a Linux process are resident in physical memory."""
    with open(f"/proc/{pid}/pagemap", "rb", buffering=0) as pagemap:

        def is_resident(address):
            pagemap.seek(address // mmap.PAGESIZE * 8)
            return int.from_bytes(pagemap.read(8), sys.byteorder) >> 63

        return sum(map(is_resident, addresses))


def test_materialize_releases_freed_native_memory(spark):
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    pid = spark._jvm.java.lang.ProcessHandle.current().pid()
    blocks = sorted(platform.allocateMemory(BLOCK_BYTES) for _ in range(1024))
    for block in blocks:
        platform.setMemory(block, 1, BLOCK_BYTES)
    # Leave allocated blocks between the freed ones so the allocator cannot trim the heap on its own.
    in_use = set(blocks[15::16])
    freed = set(blocks) - in_use
    for block in freed:
        platform.freeMemory(block)
    steps.materialize(spark.range(1, numPartitions=1))
    resident_count = count_resident_addresses(
        pid, [block + BLOCK_BYTES // 2 for block in freed]
    )
    for block in in_use:
        platform.freeMemory(block)
    assert resident_count < len(freed) / 2


def test_materialize_succeeds_when_jvm_lacks_trim_command(spark, monkeypatch):
    monkeypatch.setattr(steps, "_TRIM_COMMAND", "noSuchCommand")
    assert_rows(steps.materialize(spark.range(2)), [(0,), (1,)])
