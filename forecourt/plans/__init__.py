"""Jobs that write data: loads, mart refreshes, exports and table maintenance.

Every job can be interrupted at any point and safely rerun.
"""
