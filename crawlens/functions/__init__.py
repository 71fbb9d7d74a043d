"""Column functions: URL host, HTTP header parsing, text helpers."""
