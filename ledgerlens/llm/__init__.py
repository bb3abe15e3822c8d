"""Operators that turn raw documents into training data: language
identification, de-duplication, decontamination, personal-data detection,
scoring, sharding and packing. Nothing else in the library imports this
package."""
