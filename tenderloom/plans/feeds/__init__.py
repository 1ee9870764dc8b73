"""The four purchasing feeds: flat rows, nested releases, publication and audits."""
