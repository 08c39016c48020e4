"""The job-postings domain: its rules, the cleaning and enrichment chain, and its reports."""
