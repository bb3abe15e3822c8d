"""End-to-end batch jobs: statement reports and warehouse runs."""
