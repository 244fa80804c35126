"""End-to-end batch jobs that read the inputs, apply the operators and write datasets."""
