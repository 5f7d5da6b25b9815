"""Cleaning rules that turn raw trips, messages and Bronze lines into typed or rejected rows."""
