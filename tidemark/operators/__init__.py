"""Pure DataFrame-to-DataFrame steps; they read and write nothing themselves."""
