"""Column expressions that parse untrusted text into typed values. All of them run in the JVM."""
