"""Tender worksheets: conversion to releases, publication, storage and validation."""
