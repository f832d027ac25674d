"""Batch jobs that read the sources, apply the operators and write the results.

Every job can be safely interrupted at any point and restarted.
"""
