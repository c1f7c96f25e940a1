"""Extract municipal and market records from landed web pages and notices."""
