"""Physical data layout at run time: shared scratch storage, materialization, partitioning and hot key splitting."""
