"""Reading, conforming, publishing and writing the platform's tables."""
